"""Test models against brute-force references, injected effects and held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.plans.inputs import WeatherData
from skytally.plans.models import prediction
from skytally.plans.models.confidence import swing_ranking_confidence
from skytally.plans.models.cycles import daily_means
from skytally.plans.models.homogenization import homogenize_city_series, sensor_moves
from skytally.plans.models.profiles import (
    climate_clusters,
    cluster_climate_profiles,
    similar_climate_cities,
)
from skytally.sql_definitions import with_input_ctes
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    settings,
)


def query_reference_rows(data_dir, statement):
    return run_sql(data_dir, with_input_ctes(statement))[1]


def query_reference_profiles(data_dir):
    statement = """SELECT city, list(mean ORDER BY month) FROM (
            SELECT city, month(utc_time) AS month, avg(value) AS mean FROM readings
            WHERE dataset = 'temperature' AND value BETWEEN 180 AND 340 GROUP BY ALL
        ) GROUP BY city HAVING count(*) = 12"""
    return {
        city: np.array(profile)
        for city, profile in query_reference_rows(data_dir, statement)
    }


def mean_squared_error(df, error_expr):
    return df.agg(F.avg(F.expr(error_expr) ** 2)).first()[0]


@pytest.fixture(params=["medium_archive", "odd_archive"])
def data_dir(spark, request):
    with settings(spark, LARGE_SCALE_CONF if request.param == "odd_archive" else {}):
        yield request.getfixturevalue(request.param)


def test_similar_cities_match_brute_force_nearest_neighbours(spark, data_dir):
    profiles = query_reference_profiles(data_dir)
    expected = []
    for city, profile in profiles.items():
        neighbours = sorted(
            (float(np.linalg.norm(profile - other)), name)
            for name, other in profiles.items()
            if name != city
        )
        expected += [
            (city, position, name, distance)
            for position, (distance, name) in enumerate(neighbours[:5], 1)
        ]
    assert_rows_equal(similar_climate_cities(spark, data_dir), expected)


def test_climate_clusters_converge_and_are_no_worse_than_temperature_bands(
    spark, data_dir, tmp_path
):
    profiles = query_reference_profiles(data_dir)
    cities, labels, distances, annual_means = zip(
        *collect_sorted_rows(climate_clusters(spark, data_dir, str(tmp_path)))
    )
    assert list(cities) == sorted(profiles)
    assert set(labels) == set(range(6))
    points, labels = np.array([profiles[city] for city in cities]), np.array(labels)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    saved_centroids = (
        spark.read.json(str(tmp_path / "climate_centres")).orderBy("cluster").collect()
    )
    assert np.allclose(
        [row.point for row in saved_centroids], centroids, rtol=0, atol=1e-9
    )
    assert np.allclose(
        distances, np.linalg.norm(points - centroids[labels], axis=1), rtol=0, atol=1e-9
    )
    assert np.allclose(annual_means, points.mean(axis=1), rtol=0, atol=1e-9)
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        )
        >= 0.98
    )
    bands = np.array_split(points[points.mean(axis=1).argsort()], 6)
    assert (
        np.square(distances).sum()
        <= sum(np.square(band - band.mean(axis=0)).sum() for band in bands) + 1e-9
    )


@pytest.mark.parametrize(("copies", "others"), [(60, 5), (60, 2), (1, 2), (7, 0)])
def test_each_distinct_profile_gets_its_own_cluster_despite_duplicates(
    spark, copies, others
):
    temperatures = [280.1] * copies + [281.0 + offset for offset in range(others)]
    rows = [
        (f"city {i}", [temperature] * 12) for i, temperature in enumerate(temperatures)
    ]
    members_df = cluster_climate_profiles(
        spark.createDataFrame(rows, "city string, point array<double>")
    ).members
    assert members_df.count() == len(rows)
    assert members_df.filter("distance > 1e-9 OR cluster NOT BETWEEN 0 AND 5").isEmpty()


@pytest.fixture(scope="module")
def moved_sensors():
    """Return synthetic input tables and the sensor moves injected into them.

    All cities share the same weather signal, which includes a real warming.
    """
    rng = np.random.default_rng(3)
    days = np.arange(900)
    shared_signal = (
        280
        - 10 * np.cos(2 * np.pi * days / 365.25)
        + rng.normal(0, 3, len(days))
        + 2.0 * (days >= 500)
    )
    moves = {
        "city 0": {400: 2.5},
        "city 1": {200: -3.0, 650: 2.0},
        "city 2": {120: 3.0},
        "unlisted": {700: 2.5},
    }
    series_lengths = {"city 2": 240, "city 3": 89, "city 4": 1}
    rows = []
    for city in [*[f"city {i}" for i in range(12)], "unlisted"]:
        level_shifts = sum(
            shift * (days >= start) for start, shift in moves.get(city, {}).items()
        )
        values = (
            shared_signal + rng.normal(rng.normal(0, 4), 0.8, len(days)) + level_shifts
        )
        values = values[: series_lengths.get(city)]
        rows += [
            (f"{date_from_offset(day)} 12:00:00", city, f"{value:.2f}")
            for day, value in enumerate(values)
        ]
    city_rows = [
        (f"city {i}", "X", "PST" if i == 1 else "UTC") for i in [0, *range(12)]
    ]
    return {"temperature": rows, "city_attributes": city_rows}, moves


def date_from_offset(offset_days):
    return date(2015, 9, 1) + timedelta(days=offset_days)


def test_detects_injected_sensor_moves_and_ignores_shared_warming(
    spark, archive, moved_sensors
):
    tables, moves = moved_sensors
    result_df = sensor_moves(spark, archive(**tables))
    assert_rows_equal(
        result_df.filter("NOT examined").select("city", "day"),
        [("city 3", None), ("city 4", None)],
    )
    assert result_df.select("city").distinct().count() == 13
    detected = collect_sorted_rows(result_df.filter("day IS NOT NULL").drop("examined"))
    injected = [
        (city, date_from_offset(start), shift)
        for city in moves
        for start, shift in moves[city].items()
    ]
    assert len(detected) == len(injected)
    for (city, day, shift, _), (true_city, true_day, true_shift) in zip(
        detected, injected
    ):
        assert city == true_city
        assert abs(day - true_day) <= timedelta(days=5)
        assert shift == pytest.approx(true_shift, abs=0.4)


def test_homogenization_adjusts_only_readings_before_a_sensor_move(
    spark, archive, moved_sensors
):
    tables, moves = moved_sensors
    adjusted_df = homogenize_city_series(spark, archive(**tables))
    assert adjusted_df.count() == len(tables["temperature"])
    assert adjusted_df.filter("(next_move IS NULL) <> (adjusted = value)").isEmpty()
    assert adjusted_df.filter("examined = (city IN ('city 3', 'city 4'))").isEmpty()
    errors = {city: [] for city in moves}
    for city, time, adjustment in collect_sorted_rows(
        adjusted_df.select("city", "utc_time", "adjustment")
    ):
        if city in moves:
            expected = sum(
                shift
                for start, shift in moves[city].items()
                if date_from_offset(start) > time.date()
            )
            errors[city].append(abs(adjustment - expected))
    assert max(map(np.mean, errors.values())) < 0.25


def test_homogenization_keeps_all_plausible_readings(spark, data_dir):
    plausible_sql = "SELECT city, utc_time, value FROM readings WHERE dataset = 'temperature' AND value BETWEEN 180 AND 340"
    adjusted_df = homogenize_city_series(spark, data_dir).filter("adjusted IS NOT NULL")
    assert_rows_equal(
        adjusted_df.select("city", "utc_time", "value"),
        query_reference_rows(data_dir, plausible_sql),
    )


def test_bootstrap_resamples_whole_days_and_breaks_ties_by_name(spark, archive):
    summer_days = {
        "A": [[300]],
        "B": [[290]],
        "C": [[290]],
        "D": [[290]],
        "E": [[280], [310, 310, 310]],
        "F": [],
    }
    readings = [("2017-01-15 12:00:00", city, "270") for city in summer_days]
    for city, days in summer_days.items():
        readings += [
            (f"2017-07-1{n} 12:00:00", city, str(value))
            for n, values in enumerate(days)
            for value in values
        ]
    tables = {"city_attributes": [(city, "X", "UTC") for city in summer_days]}
    result_df = swing_ranking_confidence(spark, archive(temperature=readings, **tables))
    swings = {"A": 30.0, "B": 20.0, "C": 20.0, "D": 20.0, "F": 0.0}
    zero_variance_rows = [
        ("X", city, swing, swing, swing) for city, swing in swings.items()
    ]
    assert_rows_equal(
        result_df.drop("top_share"), [*zero_variance_rows, ("X", "E", 32.5, 10.0, 40.0)]
    )
    assert_rows_equal(
        result_df.select("city", "top_share"),
        zip("ABCDEF", [1.0, 1.0, 0.25, 0.0, 0.75, 0.0]),
        tolerance=0.05,
    )
    assert collect_sorted_rows(
        swing_ranking_confidence(spark, archive(temperature=readings[::-1], **tables))
    ) == collect_sorted_rows(result_df)


FORECAST_ROWS_SQL = """WITH days AS (
        SELECT city, utc_time::DATE AS day, avg(value) AS mean FROM readings
        WHERE dataset = 'temperature' AND value BETWEEN 180 AND 340 GROUP BY ALL
    ) SELECT this.*, earlier.mean FROM days AS this JOIN days AS earlier
    ON earlier.city = this.city AND earlier.day = this.day - 1 WHERE year(this.day) >= 2017"""
CLEAR_HOURS_SQL = """SELECT city, utc_hour,
        avg((text = 'sky is clear')::INT) FILTER (dataset = 'weather_description') > 0.5 AS label
    FROM readings GROUP BY ALL HAVING count(DISTINCT dataset) FILTER (dataset <> 'weather_description') = 3"""
HUMIDITY_HOURS_SQL = """SELECT city, utc_hour, avg(value) FILTER (dataset = 'humidity' AND value BETWEEN 0 AND 100) AS label
    FROM readings GROUP BY ALL HAVING bool_or(dataset = 'temperature') AND bool_or(dataset = 'weather_description')"""


def held_out(data_dir, hours_sql):
    """Return the held-out hourly rows (2017 onwards) and the mean label of the earlier training rows."""
    test_rows = query_reference_rows(
        data_dir, f"SELECT * FROM ({hours_sql}) WHERE year(utc_hour) >= 2017"
    )
    return (
        test_rows,
        query_reference_rows(
            data_dir,
            f"SELECT avg(label::DOUBLE) FROM ({hours_sql}) WHERE year(utc_hour) < 2017",
        )[0][0],
    )


def test_forecast_beats_persistence_baseline(spark, medium_archive, tmp_path):
    forecast_df = prediction.next_day_temperature_forecast(
        spark, medium_archive, str(tmp_path)
    )
    assert_rows_equal(
        forecast_df.drop("predicted"),
        query_reference_rows(medium_archive, FORECAST_ROWS_SQL),
    )
    assert mean_squared_error(
        forecast_df, "predicted - actual"
    ) < 0.95 * mean_squared_error(forecast_df, "previous - actual")
    assert (tmp_path / "next_day_temperature" / "metadata").exists()


def test_classifier_halves_base_rate_brier_score(spark, medium_archive):
    scored_df = prediction.clear_sky_classifier(spark, medium_archive)
    test_rows, base_rate = held_out(medium_archive, CLEAR_HOURS_SQL)
    assert_rows_equal(
        scored_df.filter("probability BETWEEN 0 AND 1").drop("probability"), test_rows
    )
    assert mean_squared_error(
        scored_df, "probability - int(is_clear)"
    ) < 0.5 * mean_squared_error(scored_df, f"{base_rate}D - int(is_clear)")


def test_humidity_imputation_beats_mean_baseline(spark, medium_archive):
    scored_df = prediction.impute_humidity(spark, medium_archive)
    test_rows, train_mean = held_out(medium_archive, HUMIDITY_HOURS_SQL)
    assert_rows_equal(
        scored_df.filter("predicted BETWEEN 0 AND 100").drop("predicted"), test_rows
    )
    assert mean_squared_error(
        scored_df, "predicted - humidity"
    ) < 0.7**2 * mean_squared_error(scored_df, f"{train_mean}D - humidity")


def test_models_score_all_held_out_rows_in_edge_case_data(spark, odd_archive):
    forecast_df = prediction.next_day_temperature_forecast(spark, odd_archive).filter(
        "predicted BETWEEN 100 AND 400"
    )
    assert_rows_equal(
        forecast_df.drop("predicted"),
        query_reference_rows(odd_archive, FORECAST_ROWS_SQL),
    )
    clear_sky_df = prediction.clear_sky_classifier(spark, odd_archive).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        clear_sky_df.drop("probability"), held_out(odd_archive, CLEAR_HOURS_SQL)[0]
    )
    humidity_df = prediction.impute_humidity(spark, odd_archive).filter(
        "predicted BETWEEN 0 AND 100"
    )
    assert_rows_equal(
        humidity_df.drop("predicted"), held_out(odd_archive, HUMIDITY_HOURS_SQL)[0]
    )


@pytest.mark.parametrize(
    "years", [(2017,), (2016, 2017)], ids=["nothing to learn from", "constant labels"]
)
def test_models_handle_degenerate_training_data(spark, archive, tmp_path, years):
    times = [f"{year}-05-0{day} 10:00:00" for year in years for day in (1, 2)]
    values = {
        "temperature": "280",
        "humidity": "50",
        "pressure": "1000",
        "weather_description": "rain",
    }
    data_dir = archive(
        **{
            name: [(time, "A", value) for time in times]
            for name, value in values.items()
        }
    )
    assert_rows_equal(
        prediction.next_day_temperature_forecast(spark, data_dir).select("predicted"),
        [(280.0,)],
    )
    assert_rows_equal(
        prediction.impute_humidity(spark, data_dir, str(tmp_path)).select("predicted"),
        [(50.0,)] * 2,
    )
    assert any((tmp_path / "humidity").rglob("part-*"))
    assert (
        prediction.clear_sky_classifier(spark, data_dir)
        .filter("probability BETWEEN 0 AND 0.5")
        .count()
        == 2
    )


def test_predictions_have_no_target_leakage(spark, small_archive, tmp_path):
    data = WeatherData.from_tables(spark, small_archive)
    measures = data.measure_readings()
    descriptions_df = data.readings("weather_description")

    def run_models(output_dir, transform):
        daily_df = daily_means(transform(measures["temperature"], "2017-06-01", 200.0))
        forecast_df = prediction.forecast_next_day(daily_df, f"{output_dir}/a").filter(
            "day <= '2017-06-01'"
        )
        clear_sky_df = prediction.classify_clear_hours(
            measures,
            transform(descriptions_df, "2017-01-01", "rain"),
            f"{output_dir}/b",
        )
        humidity_df = transform(measures["humidity"], "2017-01-01", 1.0)
        imputed_df = prediction.estimate_humidity(
            measures["temperature"], descriptions_df, humidity_df, f"{output_dir}/c"
        )
        return (
            forecast_df.drop("actual"),
            clear_sky_df.drop("is_clear"),
            imputed_df.drop("humidity"),
        )

    def corrupt_targets(readings_df, start_date, value):
        should_corrupt = F.to_date("utc_time") >= start_date
        return readings_df.withColumn(
            "value", F.when(should_corrupt, value).otherwise(F.col("value"))
        )

    baseline_dfs = run_models(tmp_path / "honest", lambda readings_df, *_: readings_df)
    for actual_df, expected_df in zip(
        run_models(tmp_path / "falsified", corrupt_targets), baseline_dfs
    ):
        assert_rows_equal(actual_df, collect_sorted_rows(expected_df), tolerance=1e-6)
