"""Tests for applying corrections and duplicate deliveries to stored tables."""

from datetime import datetime
from shutil import copytree

import pytest

from skytally.plans.inputs import WeatherData
from skytally.plans.updates import ageing
from skytally.plans.updates.corrections import (
    UPDATES_DATASET,
    ReadingTable,
    split_updates,
    upsert_temperature_updates,
)
from skytally.plans.updates.history import temperature_version_history
from skytally.plans.updates.incremental import IncrementalMetrics
from skytally.plans.updates.refresh import CorrectedMetrics
from skytally.sources.layouts import LAYOUTS
from tests.support import assert_rows_equal

JANUARY, MAY, JULY = (datetime(2016, month, 15) for month in (1, 5, 7))
STATION_ROWS = [("A", "X", "UTC"), ("B", "Y", "UTC")]
UPDATE_ROWS = [
    (str(JANUARY), "A", "1"),
    (str(JANUARY), "A", "3"),
    (str(JANUARY), "B", "5"),
    (str(MAY), "A", "7"),
    (str(JULY), "A", "9"),
]


def update(update_id, update_day, operation, reading_time, value=None):
    return (
        update_id,
        datetime(2018, 1, update_day),
        operation,
        str(reading_time),
        "A",
        value,
    )


def get_valid_updates(spark, *rows):
    return split_updates(spark.createDataFrame(rows, LAYOUTS[UPDATES_DATASET].schema))[
        0
    ]


def list_part_files(directory):
    return set(directory.rglob("part-*"))


def test_merge_is_idempotent_and_ignores_stale_updates(spark, archive, tmp_path):
    readings_df = WeatherData.from_tables(
        spark, archive(temperature=UPDATE_ROWS)
    ).readings("temperature")
    table = ReadingTable.create(readings_df, str(tmp_path / "table"))
    original_files = list_part_files(tmp_path)
    newer_updates_df = get_valid_updates(
        spark, update(1, 9, "set", JANUARY, "2"), update(2, 9, "delete", MAY)
    )
    stale_updates_df = get_valid_updates(
        spark, update(3, 8, "delete", JANUARY), update(4, 8, "set", MAY, "8")
    )
    for updates_df in (
        newer_updates_df,
        newer_updates_df,
        stale_updates_df,
        get_valid_updates(spark),
    ):
        table.merge(updates_df)
        assert_rows_equal(
            table.read(),
            [("A", JANUARY, 2.0, 1), ("B", JANUARY, 5.0, None), ("A", JULY, 9.0, None)],
        )
    assert {
        file.parent.name for file in original_files & list_part_files(tmp_path)
    } == {f"period={2016 * 12 + 6}"}


def test_invalid_updates_are_quarantined_unchanged(spark, archive, tmp_path):
    invalid_updates = [
        update(1, 1, "SET", MAY, "1"),
        update(2, 1, None, MAY),
        update(3, 1, "set", MAY, "NaN"),
    ]
    data_dir = archive(
        temperature=UPDATE_ROWS,
        temperature_updates=[*invalid_updates, update(4, 1, "delete", JULY, "junk")],
    )
    assert upsert_temperature_updates(spark, data_dir, str(tmp_path)).count() == 4
    assert_rows_equal(spark.read.parquet(str(tmp_path / "quarantine")), invalid_updates)


def test_refresh_rewrites_only_affected_partitions_and_removes_empty_ones(
    spark, archive, tmp_path
):
    data = WeatherData.from_tables(
        spark, archive(temperature=UPDATE_ROWS, city_attributes=STATION_ROWS)
    )
    table = CorrectedMetrics(spark, str(tmp_path / "metrics"), data)
    previous_updates_df = get_valid_updates(spark, update(1, 1, "set", JULY, "10"))
    table.publish(previous_updates_df)
    original_files = list_part_files(tmp_path)
    table.refresh(
        previous_updates_df,
        get_valid_updates(
            spark, update(2, 2, "set", JANUARY, "4"), update(3, 2, "delete", MAY)
        ),
    )
    expected = [(1, "X", 4.0, True), (1, "Y", 5.0, False), (7, "X", 10.0, False)]
    assert_rows_equal(
        table.read().select("month", "country", "mean", "refreshed"), expected
    )
    assert {
        file.parent.name for file in original_files & list_part_files(tmp_path)
    } == {"month=7"}
    assert spark.read.parquet(str(tmp_path / "metrics")).count() == len(expected)


def test_delivery_replayed_after_restart_is_not_double_counted(
    spark, archive, tmp_path
):
    deliveries = {
        "first": [(str(MAY), "A", "1"), (str(MAY), "B", "5")],
        "second": [(str(MAY), "A", "3")],
    }
    for delivery_id in ("first", "first", "second", "first", "second"):
        data = WeatherData.from_tables(
            spark,
            archive(temperature=deliveries[delivery_id], city_attributes=STATION_ROWS),
        )
        metrics = IncrementalMetrics(spark, str(tmp_path))
        metrics.absorb(delivery_id, data.readings("temperature"), data.cities)
    assert_rows_equal(
        metrics.read(),
        [
            (2016, 5, "X", 2, 2.0, 1.0, 1.0, 3.0, 2),
            (2016, 5, "Y", 1, 5.0, 0.0, 5.0, 5.0, 1),
        ],
    )


def test_replayed_delivery_is_skipped_when_only_latest_state_is_retained(
    spark, archive, tmp_path
):
    data = WeatherData.from_tables(
        spark, archive(temperature=UPDATE_ROWS[3:4], city_attributes=STATION_ROWS)
    )
    full_history_metrics, latest_only_metrics = (
        IncrementalMetrics(spark, str(tmp_path / name)) for name in ("whole", "expired")
    )
    for delivery_id in ("first", "second", "third"):
        full_history_metrics.absorb(
            delivery_id, data.readings("temperature"), data.cities
        )
    copytree(
        tmp_path / "whole",
        tmp_path / "expired",
        ignore=lambda *_: ["batch-00000000", "batch-00000001"],
    )
    for delivery_id in ("fourth", "first"):
        latest_only_metrics.absorb(
            delivery_id, data.readings("temperature"), data.cities
        )
    assert_rows_equal(
        latest_only_metrics.read().select("samples", "deliveries"), [(4, 4)]
    )


def test_version_history_ignores_no_op_updates(spark, archive):
    updates = [
        update(1, 1, "set", JANUARY, " 1.0"),
        update(2, 2, "delete", JANUARY),
        update(3, 2, "set", JANUARY, "4"),
        update(3, 2, "set", JANUARY, "4"),
        update(4, 3, "delete", JANUARY),
        update(5, 4, "delete", JANUARY),
        update(0, 5, "set", JANUARY, "4"),
        update(6, 1, "delete", MAY),
        update(7, 2, "set", MAY, "7"),
    ]
    update_times = {day: datetime(2018, 1, day) for day in range(1, 6)}
    expected = [
        ("A", JANUARY, 1, 1.0, None, update_times[2], None),
        ("A", JANUARY, 2, 4.0, update_times[2], update_times[3], 3),
        ("A", JANUARY, 3, 4.0, update_times[5], None, 0),
        ("A", MAY, 1, 7.0, update_times[2], None, 7),
        ("B", JANUARY, 1, 5.0, None, None, None),
    ]
    data_dir = archive(temperature=UPDATE_ROWS[:3], temperature_updates=updates)
    assert_rows_equal(temperature_version_history(spark, data_dir), expected)


def test_downsampling_preserves_statistics_and_resumes_after_failure(
    spark, archive, tmp_path, monkeypatch
):
    timestamps = [
        "2017-01-31 00:00:00",
        "2017-01-31 23:59:59",
        "2017-02-01 00:00:00",
        "2017-11-02 23:59:59",
    ]
    readings = [
        *zip(timestamps, "AAAA", "2468"),
        *[("2017-11-03 00:00:00", "A", "9")] * 2,
    ]
    data_dir = archive(pressure=readings)

    def raise_os_error(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(ageing, "set_aside", raise_os_error)
        ageing.age_out_readings(spark, data_dir, str(tmp_path))
    expected = [
        ("day", datetime(2017, 1, 31), 2, 3.0, 1.0, 2.0, 4.0),
        ("hour", datetime(2017, 2, 1), 1, 6.0, 0.0, 6.0, 6.0),
        ("hour", datetime(2017, 11, 2, 23), 1, 8.0, 0.0, 8.0, 8.0),
        *[("raw", datetime(2017, 11, 3), 1, 9.0, 0.0, 9.0, 9.0)] * 2,
    ]
    assert_rows_equal(
        ageing.age_out_readings(spark, data_dir, str(tmp_path)).drop("measure", "city"),
        expected,
    )
    assert spark.read.parquet(
        str(tmp_path / "archive"), recursiveFileLookup=True
    ).count() == len(expected)
