"""Tests for file readers and writers. The malformed lines are synthetic test data."""

import json
import shutil
from unittest.mock import Mock

import pytest

from skytally.plans.questions.steps import (
    monthly_temperature_json,
    monthly_temperature_records,
)
from skytally.sources.avro import AVRO_FORMAT, read_avro, write_avro
from skytally.sources.change_log import ChangeLog, cluster_by_hash
from skytally.sources.csv import MULTILINE_MARKER, read_csv, read_data_lines
from skytally.sources.datasets import read_dataset, write_dataset
from skytally.sources.filesystem import exists
from skytally.sources.json_lines import publish_json_lines, read_json_lines
from skytally.sources.layouts import LAYOUTS
from skytally.sources.tables import publish_table, overwrite_partitions
from skytally.workspace import (
    CHECKPOINT_DIR_KEY,
    is_file_scan,
    new_temp_path,
    materialize_to_parquet,
    working_tables,
)
from tests.support import assert_rows_equal, collect_sorted_rows, settings


def test_csv_header_rows_are_dropped_at_any_position(spark, tmp_path):
    (tmp_path / "0 empty.csv").write_text("")
    (tmp_path / "1 [first].csv").write_text(
        'time,name\r\n1," A, ""B"" ",extra\r\ntime,name\r\n2\r\n'
    )
    (tmp_path / "2 headless.csv").write_text("3,C\nTime,Name\n")
    expected = [("1", ' A, "B" '), ("2", None), ("3", "C"), ("Time", "Name")]
    assert_rows_equal(read_csv(spark, str(tmp_path), ["left", "right"]), expected)


def test_csv_header_is_dropped_when_file_has_multiple_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(500)]
    (tmp_path / "long.csv").write_text("\n".join(["header", *lines, "", "header", ""]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_rows_equal(
            read_data_lines(spark, str(tmp_path / "long.csv")),
            [(line,) for line in [*lines, ""]],
        )


def test_read_avro_handles_differing_field_order_record_name_and_value_type(
    spark, tmp_path
):
    for data_type in ("string", "float", "double"):
        write_avro(
            spark.sql(f"SELECT 0 AS other, {data_type}('280.1') AS value, 'A' AS city"),
            str(tmp_path / data_type),
        )
    int_writer = spark.sql("SELECT 'B' AS city, 55 AS value").write.format(AVRO_FORMAT)
    int_writer.options(recordName="Reading", recordNamespace="example").save(
        str(tmp_path / "int")
    )
    write_avro(spark.sql("SELECT 7L AS value"), str(tmp_path / "nameless"))
    expected = [*[("A", "280.1")] * 3, ("B", "55"), (None, "7")]
    assert_rows_equal(read_avro(spark, str(tmp_path), ["city", "value"]), expected)


def test_city_table_is_stored_with_capitalized_city_column(spark, tmp_path):
    cities_df = spark.createDataFrame(
        [("A", "X", "UTC")], "city string, country string, timezone string"
    )
    write_dataset(cities_df, f"{tmp_path}/site-", "city_attributes", "avro")
    stored_df = spark.read.format(AVRO_FORMAT).load(
        f"{tmp_path}/site-avro/city_attributes.avro"
    )
    assert stored_df.columns == ["City", "country", "timezone"]
    assert (
        read_dataset(spark, f"{tmp_path}/site-", "city_attributes", "avro").columns
        == cities_df.columns
    )


def test_unsupported_format_is_rejected(spark):
    with pytest.raises(ValueError, match="parquet"):
        read_dataset(spark, "anywhere/", "temperature", "parquet")


def test_publish_json_lines_overwrites_previous_output(spark, tmp_path):
    publish_json_lines(spark.range(100, numPartitions=5), str(tmp_path / "numbers"))
    assert_rows_equal(
        publish_json_lines(spark.range(2, numPartitions=1), str(tmp_path / "numbers")),
        [(0,), (1,)],
    )


def test_failed_json_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "numbers")
    publish_json_lines(spark.range(2), path)
    with pytest.raises(Exception, match="bad row"):
        publish_json_lines(
            spark.range(9).selectExpr("if(id = 7, raise_error('bad row'), id) AS id"),
            path,
        )
    assert_rows_equal(read_json_lines(spark, path, "id long"), [(0,), (1,)])


def test_overwrite_partitions_preserves_untouched_and_backs_up_replaced_partitions(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    schema = "value string, year int, month int"
    partition_columns = ["year", "month"]
    old_rows = [("old", 2016, 1), ("old", 2016, 2)]
    new_rows = [("new", 2016, 2), ("new", 2017, 1)]
    for rows in (old_rows, new_rows, []):
        overwrite_partitions(
            spark.createDataFrame(rows, schema), path, partition_columns
        )
    assert_rows_equal(spark.read.parquet(path), [old_rows[0], *new_rows])
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert_rows_equal(spark.read.parquet(str(backup_dir)).select("value"), [("old",)])


def test_serialized_json_matches_nested_records(spark, archive):
    data_dir = archive(
        city_attributes=[("A", 'Ünï "X"', "UTC")],
        temperature=[
            ("2016-01-01 00:00:00", "A", "3"),
            ("2016-01-02 00:00:00", "A", "7"),
        ],
    )
    record = {
        "year": 2016,
        "month": 1,
        "country": 'Ünï "X"',
        "metrics": dict(mean=5.0, stdev=2.0, min=3.0, max=7.0),
    }
    assert [
        row.asDict(True)
        for row in monthly_temperature_records(spark, data_dir).collect()
    ] == [record]
    expected_json = json.dumps(record, separators=(",", ":"), ensure_ascii=False)
    assert collect_sorted_rows(monthly_temperature_json(spark, data_dir)) == [
        (expected_json,)
    ]


def test_change_log_ignores_uncommitted_batches_and_retries_are_idempotent(
    spark, tmp_path
):
    schema = "key string, value int"
    table = ChangeLog(
        spark, str(tmp_path), schema, cluster_by_hash("key"), replace_by=["key"]
    )
    assert_rows_equal(table.read(), [])
    table.write(0, spark.createDataFrame([("a", 1), ("b", 1)], schema))
    ignore_success_marker = shutil.ignore_patterns("*SUCCESS*")
    shutil.copytree(
        tmp_path / "batch-00000000",
        tmp_path / "batch-00000001",
        ignore=ignore_success_marker,
    )
    assert table.live_batches() == [0]
    for _ in range(2):
        table.write(1, spark.createDataFrame([("b", None), ("c", 2)], schema))
        assert_rows_equal(table.read(), [("a", 1), ("b", None), ("c", 2)])
    assert_rows_equal(
        table.matching(spark.sql("SELECT 'b' AS key"), ["key"], before=1), [("b", 1)]
    )


def test_change_log_compacts_batches_and_drops_superseded_rows(spark, tmp_path):
    table = ChangeLog(
        spark,
        str(tmp_path),
        "key int, value int",
        cluster_by_hash("key"),
        replace_by=["key"],
    )
    for batch_id in range(10):
        table.write(
            batch_id, spark.sql(f"SELECT {batch_id % 3} AS key, {batch_id} AS value")
        )
    assert table.live_batches() == [9, 8, 7]
    assert spark.read.parquet(str(tmp_path / "batch-00000007")).count() == 3
    assert_rows_equal(table.read(), [(0, 9), (1, 7), (2, 8)])


def test_publish_table_backs_up_previous_table_and_preserves_it_on_failure(
    spark, tmp_path
):
    path = str(tmp_path / "numbers")
    publish_table(spark.range(5), path)
    with pytest.raises(Exception, match="made-up failure"):
        publish_table(
            spark.sql("SELECT bigint(raise_error('made-up failure')) AS id"), path
        )
    assert spark.read.parquet(path).count() == 5
    assert_rows_equal(publish_table(spark.range(1), path), [(0,)])
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 5


def test_multiline_marker_is_written_only_when_needed_and_detected_by_new_sessions(
    spark, tmp_path
):
    for name, value in (("weather_description", "two\nlines"), ("temperature", "280")):
        rows = [("2016-01-01 00:00:00", "A", value)]
        write_dataset(
            spark.createDataFrame(rows, LAYOUTS[name].schema),
            f"{tmp_path}/",
            name,
            "csv",
        )
        assert_rows_equal(
            read_dataset(spark.newSession(), f"{tmp_path}/", name, "csv"), rows
        )
    assert [marker.parent.name for marker in tmp_path.rglob(MULTILINE_MARKER)] == [
        "weather_description.csv"
    ]


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark, "numbers") as materialize:
        numbers_df = materialize(spark.range(3))
        assert is_file_scan(numbers_df.filter("id > 0")) and not is_file_scan(
            numbers_df.repartition(2)
        )
    assert not any(exists(spark, file) for file in numbers_df.inputFiles())


def test_temp_files_use_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert new_temp_path(spark, "run") != new_temp_path(spark, "run")
            assert all(
                str(tmp_path) in file
                for file in materialize_to_parquet(
                    spark.range(3), "numbers"
                ).inputFiles()
            )


def test_temp_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_temp_path(mock_spark, "run")
