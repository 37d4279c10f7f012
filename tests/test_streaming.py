"""Tests for streaming job output after each input delivery, including restarts and failure recovery."""

from datetime import datetime, timedelta
from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from skytally.plans.questions.steps import rank_comparison
from skytally.session import BROADCAST_BYTES_KEY
from skytally.sources.change_log import ChangeLog
from skytally.sources.layouts import CITIES_DATASET, READING_DATASETS
from skytally.sources.tables import BatchTable
from skytally.streaming.inbox import read_input_streams
from skytally.streaming.jobs import StreamJob
from skytally.streaming.monitors import frost_episodes_job, latest_conditions_job
from skytally.streaming.questions import (
    clear_cities_job,
    country_metrics_job,
    stream_country_metrics,
    swing_ranking_job,
)
from skytally.streaming.readings import (
    deduplication_job,
    ingest_job,
    pairing_job,
    stream_deduplicate_readings,
)
from tests.boundary_rows import (
    SWING_CITY_ENTRIES,
    SWING_READINGS,
    make_spring_descriptions,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    write_raw_file,
)

MIDNIGHT, DAWN, NOON = (datetime(2016, 1, 1, hour) for hour in (0, 6, 12))
CITY_NAMES = [f"town {i}" for i in range(30_000)]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes input files, runs a new job from its checkpoint, and returns the result."""
    file_ids = count()
    for name in READING_DATASETS:
        (tmp_path / "inbox" / name).mkdir(parents=True)

    def run_job(build_job, city_rows=SWING_CITY_ENTRIES, **datasets):
        write_raw_file(tmp_path / "cities.parquet", CITIES_DATASET, city_rows)
        cities_df = spark.read.parquet(str(tmp_path / "cities.parquet"))
        for name, rows in datasets.items():
            string_rows = [tuple(map(str, row)) for row in rows]
            write_raw_file(
                tmp_path / "inbox" / name / f"{next(file_ids)}.parquet",
                name,
                string_rows,
            )
        job = build_job(
            read_input_streams(spark, str(tmp_path / "inbox"), cities_df),
            f"{tmp_path}/",
        )
        job.catch_up()
        return job.result()

    return run_job


def test_ingest_appends_valid_samples_and_quarantines_invalid_rows(
    spark, deliver, tmp_path
):
    deliver(ingest_job, temperature=[(DAWN, "A", 1), (DAWN, "Unlisted", 1)])
    samples_df = deliver(ingest_job, temperature=[(DAWN, "A", 1), (DAWN, "A", "n/a")])
    assert_rows_equal(samples_df, [("A", "X", DAWN, DAWN, 1.0)] * 2)
    quarantine_df = spark.read.parquet(
        str(tmp_path / "quarantine"), recursiveFileLookup=True
    )
    assert_rows_equal(
        quarantine_df,
        [
            (str(DAWN), "Unlisted", "1", "unknown_city"),
            (str(DAWN), "A", "n/a", "bad_number"),
        ],
    )


def test_deduplication_removes_arbitrarily_late_duplicates(deliver):
    deliver(
        deduplication_job,
        temperature=[
            (DAWN, "A", "280.1"),
            (DAWN, "A", "0"),
            (datetime(2018, 1, 1), "A", 1),
        ],
    )
    deduplicated_df = deliver(
        deduplication_job,
        temperature=[(DAWN, "A", " 280.10 "), (DAWN, "A", "-0"), (DAWN, "A", 281)],
    )
    assert_rows_equal(
        deduplicated_df.select("value"), [(0.0,), (1.0,), (280.1,), (281.0,)]
    )


def test_stream_join_emits_each_pair_once_regardless_of_arrival_order(deliver):
    assert_rows_equal(
        deliver(
            pairing_job, temperature=[(DAWN, "A", 280)], humidity=[(NOON, "A", 50)]
        ),
        [],
    )
    joined_df = deliver(
        pairing_job,
        temperature=[(NOON, "A", 290), (DAWN, "A", "280.0")],
        humidity=[(DAWN, "A", 60)],
    )
    expected_pairs = [("A", DAWN, 280.0, 60.0), ("A", NOON, 290.0, 50.0)]
    assert_rows_equal(joined_df, expected_pairs)
    with_conflicts_df = deliver(
        pairing_job,
        temperature=[(DAWN, "A", 281)],
        humidity=[(DAWN, "A", 60), (DAWN, "A", 61)],
    )
    assert_rows_equal(
        with_conflicts_df,
        [
            *expected_pairs,
            ("A", DAWN, 280.0, 61.0),
            ("A", DAWN, 281.0, 60.0),
            ("A", DAWN, 281.0, 61.0),
        ],
    )


def test_clear_city_is_emitted_once_in_batch_that_reaches_threshold(deliver):
    *initial_rows, last_row = make_spring_descriptions("A")
    assert_rows_equal(deliver(clear_cities_job, weather_description=initial_rows), [])
    assert_rows_equal(
        deliver(clear_cities_job, weather_description=[last_row]), [(2016, "A")]
    )
    assert_rows_equal(
        deliver(clear_cities_job, weather_description=make_spring_descriptions("A")),
        [(2016, "A")],
    )


def test_swing_ranking_removes_city_that_drops_out_of_top_three(deliver):
    ranking_df = deliver(swing_ranking_job, temperature=SWING_READINGS)
    assert_rows_equal(ranking_df.select("city", "new_position"), [("A", 1), ("C", 3)])
    ranking_df = deliver(
        swing_ranking_job, temperature=[("2017-07-16 13:00:00", "A", 240)]
    )
    assert_rows_equal(ranking_df.select("city", "new_position"), [("C", 2), ("D", 3)])


def test_swing_ranking_matches_batch_result_when_old_year_ranks_change(
    spark, deliver, archive
):
    cumulative_rows = []
    for new_rows in (
        SWING_READINGS,
        [("2016-07-15 12:00:00", "E", "320")],
        [("2016-07-16 12:00:00", "E", "240")],
    ):
        cumulative_rows += new_rows
        expected_df = rank_comparison(
            spark,
            archive(temperature=cumulative_rows, city_attributes=SWING_CITY_ENTRIES),
        )
        assert_rows_equal(
            deliver(swing_ranking_job, temperature=new_rows),
            collect_sorted_rows(expected_df),
        )


def test_late_reading_does_not_overwrite_newer_reading(deliver):
    deliver(
        latest_conditions_job,
        temperature=[(NOON, "A", "9.0")],
        weather_description=[(DAWN, "A", "rain")],
    )
    latest_df = deliver(
        latest_conditions_job, temperature=[(DAWN, "A", 1), (NOON, "A", "10.0")]
    )
    assert_rows_equal(
        latest_df,
        [
            ("A", "temperature", NOON, "10.0", 3),
            ("A", "weather_description", DAWN, "rain", 1),
        ],
    )


def test_frost_episodes_split_on_six_hour_gap_and_merge_on_late_reading(deliver):
    split_df = deliver(
        frost_episodes_job,
        temperature=[(MIDNIGHT, "A", 270), (DAWN, "A", 260), (NOON, "A", 273.15)],
    )
    assert_rows_equal(
        split_df, [("A", MIDNIGHT, MIDNIGHT, 1, 270.0), ("A", DAWN, DAWN, 1, 260.0)]
    )
    merged_df = deliver(
        frost_episodes_job, temperature=[("2016-01-01 00:00:01", "A", 273)]
    )
    assert_rows_equal(merged_df, [("A", MIDNIGHT, DAWN, 3, 260.0)])


def test_live_job_resumes_from_backfill_checkpoint(spark, archive, tmp_path):
    data_dir = archive(
        city_attributes=SWING_CITY_ENTRIES,
        pressure=[(str(NOON), "A", "1"), (str(NOON), "B", "2")],
    )
    stream_country_metrics(spark, data_dir, str(tmp_path))
    input_streams = read_input_streams(
        spark,
        str(tmp_path / "inbox"),
        spark.read.parquet(f"{data_dir}/city_attributes.parquet"),
    )
    job = country_metrics_job(input_streams, f"{tmp_path}/")
    (query,) = job.start(processingTime="100 milliseconds")
    try:
        write_raw_file(
            tmp_path / "arriving.parquet", "pressure", [(str(DAWN), "C", "6")]
        )
        (tmp_path / "arriving.parquet").rename(
            tmp_path / "inbox" / "pressure" / "live.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result().select("samples", "mean"), [(3, 3.0)])


@pytest.mark.parametrize(
    ("build_job", "datasets", "writes_before_failure", "expected"),
    [
        (
            country_metrics_job,
            {"pressure": [(NOON, "A", 9)]},
            1,
            [("pressure", 2016, 1, "X", 1, 9.0, 0.0, 9.0, 9.0)],
        ),
        (
            clear_cities_job,
            {"weather_description": make_spring_descriptions("A")},
            2,
            [(2016, "A")],
        ),
        (
            deduplication_job,
            {"temperature": [(NOON, "A", 9)] * 2},
            1,
            [("A", NOON, 9.0)],
        ),
        (
            pairing_job,
            dict.fromkeys(["temperature", "humidity"], [(NOON, "A", 9)]),
            1,
            [("A", NOON, 9.0, 9.0)],
        ),
        (
            frost_episodes_job,
            {"temperature": [(NOON, "A", 270)]},
            1,
            [("A", NOON, NOON, 1, 270.0)],
        ),
        (
            swing_ranking_job,
            {"temperature": SWING_READINGS[:4]},
            2,
            [("X", "A", 1, 30.0, 1, 5.0)],
        ),
    ],
    ids=["metrics", "clear", "deduplication", "pairing", "frost", "swing"],
)
def test_batch_retry_after_post_write_failure_is_idempotent(
    deliver, monkeypatch, build_job, datasets, writes_before_failure, expected
):
    original_write = BatchTable.write
    write_counter = count(1)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        if next(write_counter) == writes_before_failure:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(BatchTable, "write", write_then_fail)
        deliver(build_job, **datasets)
    assert_rows_equal(deliver(build_job), expected)


@pytest.fixture
def traffic(monkeypatch):
    """Return a function that starts counting the stored rows scanned and the rows written by micro-batches."""

    def start_counting():
        row_counts = {"scanned": 0, "written": 0}
        original_matching = ChangeLog.matching
        original_write = BatchTable.write

        def counting_matching(table, keys_df, *args, **kwargs):
            row_counts["scanned"] += count_scanned_rows(
                original_matching(table, keys_df, *args, **kwargs)
            )
            return original_matching(table, keys_df, *args, **kwargs)

        def counting_write(table, batch_id, df, *args, **kwargs):
            row_counts["written"] += df.count()
            original_write(table, batch_id, df, *args, **kwargs)

        monkeypatch.setattr(ChangeLog, "matching", counting_matching)
        monkeypatch.setattr(BatchTable, "write", counting_write)
        return row_counts

    return start_counting


@pytest.mark.parametrize("build_job", [deduplication_job, pairing_job])
def test_small_batch_with_late_duplicate_scans_fraction_of_history(
    deliver, traffic, build_job
):
    history = [
        (MIDNIGHT + timedelta(hours=hour), city, 280)
        for hour in range(6000)
        for city in CITY_NAMES[:10]
    ]
    deliver(build_job, temperature=history)
    row_counts = traffic()
    deliver(build_job, temperature=[history[0], (*history[-1][:2], 281)])
    assert 0 < row_counts["scanned"] < len(history) / 10 and row_counts["written"] == 1


@pytest.mark.parametrize(
    ("build_job", "dataset", "value"),
    [
        (frost_episodes_job, "temperature", 270),
        (latest_conditions_job, "temperature", 270),
        (swing_ranking_job, "temperature", 270),
        (clear_cities_job, "weather_description", "sky is clear"),
    ],
)
def test_single_city_batch_scans_and_writes_fraction_of_state(
    deliver, traffic, build_job, dataset, value
):
    city_rows = [(city, "X", "UTC") for city in CITY_NAMES]
    readings = [("2017-03-01 12:00:00", city, value) for city in CITY_NAMES]
    deliver(build_job, city_rows, **{dataset: readings})
    row_counts = traffic()
    deliver(build_job, city_rows, **{dataset: readings[-1:]})
    assert (
        row_counts["scanned"] < len(CITY_NAMES) / 10 and 1 <= row_counts["written"] <= 4
    )


def test_small_batch_does_not_shuffle_large_city_table(spark, deliver, monkeypatch):
    physical_plans = []
    original_write = BatchTable.write

    def recording_write(table, batch_id, df):
        physical_plans.append(get_physical_plan(df))
        original_write(table, batch_id, df)

    monkeypatch.setattr(BatchTable, "write", recording_write)
    with settings(spark, {BROADCAST_BYTES_KEY: "300"}):
        assert deliver(ingest_job, temperature=[(NOON, "A", 1)] * 500).count() == 500
    assert physical_plans and not any(
        "hashpartitioning" in plan for plan in physical_plans
    )


def test_interrupted_backfill_completes_on_next_run(
    spark, archive, tmp_path, monkeypatch
):
    data_dir = archive(temperature=[(str(NOON), "A", str(value)) for value in range(6)])
    original_catch_up = StreamJob.catch_up

    def catch_up_then_fail(job):
        original_catch_up(job)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(StreamJob, "catch_up", catch_up_then_fail)
        stream_deduplicate_readings(spark, data_dir, str(tmp_path))
    assert stream_deduplicate_readings(spark, data_dir, str(tmp_path)).count() == 6


@pytest.mark.parametrize(
    ("limit", "partitions"),
    [({"spark.dynamicAllocation.maxExecutors": "50"}, 200), ({}, 64)],
)
def test_state_partition_count_accounts_for_dynamic_allocation(limit, partitions):
    spark_conf = {
        "spark.dynamicAllocation.enabled": "true",
        "spark.executor.cores": "4",
        **limit,
    }
    mock_spark = Mock(**{"sparkContext.defaultParallelism": 4})
    mock_spark.conf.get = lambda key, default="64": spark_conf.get(key, default)
    StreamJob(mock_spark, [], Mock()).start()
    mock_spark.conf.set.assert_any_call("spark.sql.shuffle.partitions", partitions)
