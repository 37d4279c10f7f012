"""Boundary condition tests for each job, using synthetic readings and hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from skytally.plans.climate.clipping import sigma_clipped_metrics
from skytally.plans.climate.days import (
    daily_anomalies,
    degree_days,
    heat_waves,
    record_highs,
)
from skytally.plans.climate.hours import measure_correlations, pressure_falls
from skytally.plans.climate.network import network_adjusted_means
from skytally.plans.models.cycles import seasonal_cycle_fit
from skytally.plans.quality.consolidation import consolidate_temperature_sources
from skytally.plans.quality.coverage import monthly_coverage
from skytally.plans.quality.repair import fill_hourly_gaps
from skytally.plans.quality.validation import unknown_cities
from skytally.plans.sky.clear_days import clear_cities_by_hours
from skytally.plans.sky.conditions import condition_transitions
from skytally.streaming.monitors import stream_sliding_country_means
from tests.boundary_rows import make_spring_descriptions
from tests.support import assert_rows_equal

CITY_ENTRIES = [("A", "X", "UTC"), ("B", "X", "UTC"), ("C", "X", "UTC")]


def hour(offset):
    return datetime(2016, 1, 1) + timedelta(hours=offset)


def day(offset):
    return hour(24 * offset).date()


def make_hourly_readings(values, city="A"):
    return [(str(hour(offset)), city, str(value)) for offset, value in values]


def make_daily_readings(values, city="A"):
    return make_hourly_readings(
        [(24 * offset, value) for offset, value in values], city
    )


@pytest.fixture
def run(spark, archive):
    return lambda job, **tables: job(
        spark, archive(**{"city_attributes": CITY_ENTRIES, **tables})
    )


def test_heat_wave_requires_three_consecutive_days_strictly_above_p90(run):
    highs = {
        **dict.fromkeys(range(100, 153), 280),
        0: 290,
        1: 291,
        2: 295,
        3: 292,
        10: 300,
        11: 300,
        13: 300,
    }
    assert_rows_equal(
        run(heat_waves, temperature=make_daily_readings(highs.items())),
        [("X", "A", day(1), day(3), 3, 295.0, 290.0)],
    )


def test_record_highs_exclude_ties_and_are_tracked_per_calendar_month(run):
    highs = [(0, 280), (1, 280), (2, 341), (31, 300), (366, 281), (367, 340)]
    expected = [
        ("X", "A", day(366), 281.0, 280.0, day(0)),
        ("X", "A", day(367), 340.0, 281.0, day(366)),
    ]
    assert_rows_equal(
        run(record_highs, temperature=make_daily_readings(highs)), expected
    )


def test_anomaly_window_wraps_from_day_366_through_day_7(run):
    result_df = run(
        daily_anomalies,
        temperature=make_daily_readings([(0, 1), (6, 2), (7, 3), (365, 9)]),
    )
    expected = [
        (day(0), 3.75, 4, -2.75),
        (day(6), 3.75, 4, -1.75),
        (day(7), 2.0, 3, 1.0),
        (day(365), 4.0, 3, 5.0),
    ]
    assert day(365) == date(2016, 12, 31)
    assert_rows_equal(
        result_df.select("day", "normal", "normal_days", "anomaly"), expected
    )


def test_degree_days_use_min_max_midpoint_and_exclude_freezing_point_from_frost_days(
    run,
):
    values = [
        (0, 273.15),
        (0, 274),
        (0, 289.15),
        (1, 291.15),
        (2, 294.15),
        (3, 271.15),
        (4, 179),
    ]
    assert_rows_equal(
        run(degree_days, temperature=make_daily_readings(values)),
        [("X", "A", 2016, 1, 4, 30.0, 3.0, 1)],
    )


def test_sigma_clipping_keeps_sample_at_exactly_three_standard_deviations(run):
    values = [*[(0, 0)] * 9, (0, 10), *[(31, 0)] * 10, (31, 11)]
    expected = [
        (2016, 1, "X", 10, 0, 0, 1.0, 3.0, 0.0, 10.0),
        (2016, 2, "X", 10, 1, 1, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        run(sigma_clipped_metrics, temperature=make_daily_readings(values)), expected
    )


def test_network_adjustment_reduces_new_city_bias_by_factor_of_four_per_iteration(run):
    result_df = run(
        network_adjusted_means,
        temperature=make_daily_readings([(0, 280), (31, 280)])
        + make_daily_readings([(31, 292)], "B"),
    )
    residual = 4**-9
    assert_rows_equal(
        result_df,
        [
            ("X", 2016, 1, 1, 280.0, 284 - 4 * residual),
            ("X", 2016, 2, 2, 286.0, 284 + 2 * residual),
        ],
    )


def test_interpolates_five_hour_gap_but_not_six_hour_gap(run):
    result_df = run(
        fill_hourly_gaps,
        temperature=make_hourly_readings([(0, -1), (0.5, 1), (6, 12), (13, 0)]),
    )
    assert_rows_equal(
        result_df,
        [
            *[("A", hour(n), 2.0 * n, 0 < n < 6) for n in range(7)],
            ("A", hour(13), 0.0, False),
        ],
    )


def test_coverage_handles_leap_day_and_months_without_readings(run):
    result_df = run(
        monthly_coverage,
        humidity=make_daily_readings([(59, 1), (59, 1), (59.5, 1), (91, 1)]),
    ).drop("dataset", "city")
    assert_rows_equal(
        result_df,
        [(2016, 2, 3, 2, 2 / 696), (2016, 3, 0, 0, 0.0), (2016, 4, 1, 1, 1 / 720)],
    )


def test_pressure_drop_of_exactly_four_in_exactly_three_hours_triggers_warning(run):
    values = [(0, 1004), (0.5, 1009), (3, 1000), (3.5, 849), (6, 996.5), (10, 900)]
    assert_rows_equal(
        run(pressure_falls, pressure=make_hourly_readings(values)),
        [("A", hour(3), 1000.0, 1004.0, 4.0)],
    )


def test_correlation_requires_24_overlapping_hours_and_nonzero_variance(run):
    result_df = run(
        measure_correlations,
        temperature=make_hourly_readings([(n, n) for n in range(25)]),
        humidity=make_hourly_readings([(n, 90 - 2 * n) for n in range(24)]),
        pressure=make_hourly_readings([(n, 1000.1) for n in range(1, 25)]),
    )
    assert_rows_equal(
        result_df,
        [
            ("A", "humidity", "temperature", 24, -1.0),
            ("A", "pressure", "temperature", 24, None),
        ],
    )


def test_transitions_skip_gaps_break_ties_by_name_and_count_once_per_country(run):
    conditions = [(0, "rain"), (0.5, "fog"), (1, "fog"), (2, "rain"), (4, "snow")]
    result_df = run(
        condition_transitions,
        weather_description=make_hourly_readings(conditions),
        city_attributes=CITY_ENTRIES * 2,
    )
    assert_rows_equal(
        result_df, [("X", "fog", "fog", 1, 0.5), ("X", "fog", "rain", 1, 0.5)]
    )


def test_clear_day_requires_twenty_distinct_fully_clear_hours(run):
    descriptions = (
        make_spring_descriptions("A", text=" Sky is Clear")
        + make_spring_descriptions("B", hours=range(19)) * 2
    )
    descriptions += [
        *make_spring_descriptions("C"),
        ("2016-05-15 19:59:59", "C", "rain"),
    ]
    assert_rows_equal(
        run(clear_cities_by_hours, weather_description=descriptions),
        [(2016, "X", "A", 45)],
    )


def test_seasonal_fit_recovers_sinusoid_from_twelve_monthly_samples(run):
    angles = {offset: 2 * math.pi * offset / 365.25 for offset in range(15, 366, 30)}
    sinusoid = [
        (offset, 280 - 4 * math.cos(angle) + 3 * math.sin(angle))
        for offset, angle in angles.items()
    ]
    result_df = run(
        seasonal_cycle_fit,
        temperature=make_daily_readings(sinusoid)
        + make_daily_readings(sinusoid[1:], "B"),
    )
    assert_rows_equal(
        result_df, [("A", 12, 280.0, 5.0, -4.0, 3.0, 0.0)], tolerance=1e-6
    )


def test_unknown_city_suggests_first_known_city_with_same_normalized_name(run):
    raw_name = " e\N{COMBINING ACUTE ACCENT}a"
    result_df = run(
        unknown_cities,
        city_attributes=[("Éa", "X", "UTC"), ("ÉA", "X", "UTC"), ("B", "", "UTC")],
        temperature=[
            ("never", raw_name, None),
            ("never", raw_name, None),
            ("never", "Éa", "1"),
            ("never", "", "1"),
        ],
        pressure=make_hourly_readings([(0, 1)], raw_name)
        + make_hourly_readings([(0, 1)], "B"),
    )
    assert_rows_equal(result_df, [(raw_name, 3, 2, "ÉA"), ("B", 1, 1, None)])


def test_sliding_window_includes_start_and_excludes_end(run):
    readings = [
        (str(hour(n)), "Asia/Tokyo", "A", "X", value)
        for n, value in ((0, 1.0), (18, 3.0), (24, 8.0))
    ]
    result_df = run(stream_sliding_country_means, joined_temperature=readings)
    means = {-18: 1.0, -12: 1.0, -6: 1.0, 0: 2.0, 6: 5.5, 12: 5.5, 18: 5.5, 24: 8.0}
    assert_rows_equal(
        result_df.select("period_start", "mean"),
        [(hour(start), mean) for start, mean in means.items()],
    )


def test_consolidation_keeps_highest_priority_source_per_hour_and_records_quarantine_reasons(
    spark, archive, tmp_path
):
    data_dir = archive(
        city_attributes=CITY_ENTRIES * 2,
        temperature=make_hourly_readings([(0, 280), (0.5, 282), (1, 340.5)])
        + make_hourly_readings([(0, "280.0")], " a"),
        joined_temperature=[
            (str(hour(1)), None, "A", None, 340.0),
            (str(hour(1)), "UTC", "Z", "X", 280.0),
        ],
        zoned_temperature=[
            (str(hour(0)), "UTC", "A", 280.1),
            (str(hour(1)), "UTC", "A", 180.0),
            ("", "", "A", 1.0),
        ],
    )
    expected = [
        ("A", hour(0), "temperature", 2, 281.0, 2, 0.9),
        ("A", hour(1), "joined_temperature", 1, 340.0, 2, 160.0),
    ]
    assert_rows_equal(
        consolidate_temperature_sources(spark, data_dir, str(tmp_path)), expected
    )
    reasons = {
        "temperature": "implausible",
        "joined_temperature": "unknown_city",
        "zoned_temperature": "missing_field",
    }
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).select("source", "reason"),
        reasons.items(),
    )
