"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from skytally.operators.skew import lookup_join
from skytally.plans.climate.rankings import hottest_readings_per_country
from skytally.plans.ingest.enrichment import enrich_measures
from skytally.plans.inputs import CityTable
from skytally.plans.questions.steps import (
    clear_springs,
    compared_midday_samples,
    monthly_temperature_stats,
    new_year_leaders,
    new_year_swings,
    old_year_ranking,
    rank_comparison,
    season_midday_means,
)
from skytally.plans.questions.swing import CITY_SEASON_KEYS, season_means
from skytally.session import BROADCAST_BYTES_KEY
from tests.support import LARGE_SCALE_CONF, get_physical_plan, settings


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(monthly_temperature_stats, 1), (season_midday_means, 1), (clear_springs, 2)],
)
def test_readings_are_parsed_once_and_only_partial_aggregates_are_shuffled(
    spark, small_archive, job, shuffles
):
    plan = get_physical_plan(job(spark, small_archive))
    lines = plan.splitlines()
    shuffle_inputs = [
        child
        for line, child in zip(lines, lines[1:])
        if "Exchange hashpartitioning" in line
    ]
    assert len(shuffle_inputs) == shuffles
    assert all(
        "HashAggregate" in line and "partial_" in line for line in shuffle_inputs
    )
    assert plan.count("try_cast(datetime") == 1
    assert plan.count("convert_timezone") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("scale", [{}, LARGE_SCALE_CONF], ids=["ordinary", "huge"])
def test_clear_sky_filter_is_pushed_down(spark, small_archive, scale):
    with settings(spark, {**scale, "spark.sql.maxMetadataStringLength": "5000"}):
        assert "EqualTo(value,sky is clear)" in get_physical_plan(
            clear_springs(spark, small_archive)
        )


def test_spring_months_filter_is_pushed_down(spark, small_archive):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert "GreaterThanOrEqual(datetime,2016-02-28)" in get_physical_plan(
            clear_springs(spark, small_archive)
        )


def test_compared_seasons_filter_is_pushed_down(spark, small_archive):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "GreaterThanOrEqual(datetime,2015-12-28)" in get_physical_plan(
            compared_midday_samples(spark, small_archive)
        )


@pytest.mark.parametrize(
    ("job", "first", "last"),
    [
        (new_year_swings, 2017, 2017),
        (new_year_leaders, 2017, 2017),
        (old_year_ranking, 2016, 2016),
        (rank_comparison, 2016, 2017),
    ],
)
def test_ranking_steps_scan_only_required_years(
    spark, small_archive, monkeypatch, job, first, last
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pushed_bounds = re.findall(
            r"OrEqual\(datetime,([\d-]+)\)",
            get_physical_plan(job(spark, small_archive)),
        )
    assert (min(pushed_bounds), max(pushed_bounds)) == (
        f"{first - 1}-12-28",
        f"{last}-10-02",
    )


def test_monthly_stats_are_pre_aggregated_before_shuffle_join(spark, small_archive):
    assert "BroadcastHashJoin [city" in get_physical_plan(
        monthly_temperature_stats(spark, small_archive)
    )
    with settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        _, join_subtree = get_physical_plan(
            monthly_temperature_stats(spark, small_archive)
        ).split("SortMergeJoin [city")
    assert "partial_stddev_pop" in join_subtree


@pytest.fixture
def crowded_network(spark):
    """Return a table of 500 cities and skewed readings, two thirds of which share one city and timestamp."""
    cities_df = spark.range(500).selectExpr(
        "string(id) AS city", "string(id % 3) AS country", "'UTC' AS timezone"
    )
    ids_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "int(if(id % 3 = 0, id, 0)) AS n"
    )
    return cities_df, ids_df.selectExpr(
        "string(n % 500) AS city",
        "make_timestamp_ntz(2016, 1, 1, 12, n % 59, 0) AS utc_time",
        "id AS value",
    )


def test_large_city_table_is_not_replicated_and_skewed_city_is_not_shuffled(
    spark, crowded_network
):
    cities_df, readings_df = crowded_network
    with settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        means_df = CityTable(cities_df).place(readings_df, per_city=season_means)
        lines = get_physical_plan(means_df).splitlines()
    shuffle_matches = [
        re.search(r"hashpartitioning\((.*?), \d+\)", line) for line in lines
    ]
    assert [re.sub(r"#\d+", "", match[1]) for match in shuffle_matches if match] == [
        "city",
        "city",
        ", ".join(CITY_SEASON_KEYS),
    ]
    assert (
        "partial_"
        in lines[max(index for index, match in enumerate(shuffle_matches) if match) + 1]
    )
    assert sum("BroadcastHashJoin [city" in line for line in lines) == 1
    assert not any("_salt" in line for line in lines)
    assert (means_df.count(), sum(row.samples for row in means_df.collect())) == (
        500,
        90_000,
    )


def test_small_batch_does_not_shuffle_large_city_table(spark, crowded_network):
    cities_df, readings_df = crowded_network
    batch_df = readings_df.filter("city IN ('0', '3')")
    with settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        joined_df = CityTable(cities_df).narrowed_to(batch_df).place(batch_df)
    assert (
        "hashpartitioning" not in get_physical_plan(joined_df)
        and joined_df.count() == batch_df.count()
    )


def test_hot_key_is_salted_in_proportion_to_row_count(spark, crowded_network):
    cities_df, readings_df = crowded_network
    with settings(
        spark, {BROADCAST_BYTES_KEY: "0", "spark.sql.shuffle.partitions": "60"}
    ):
        assert "values: [41]" in get_physical_plan(
            lookup_join(readings_df, cities_df, ["city"])
        )


def test_top_k_limit_is_applied_before_shuffle(spark, small_archive):
    _, shuffle_subtree = get_physical_plan(
        hottest_readings_per_country(spark, small_archive)
    ).split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in shuffle_subtree


def test_enriched_table_is_partitioned_by_measure_and_year(
    spark, small_archive, tmp_path
):
    enriched_df = enrich_measures(spark, small_archive, str(tmp_path))
    partition_df = spark.read.parquet(
        str(tmp_path / "measures" / "measure=pressure" / "year=2016")
    )
    assert (
        partition_df.count()
        == enriched_df.filter("measure = 'pressure' AND year = 2016").count()
        > 0
    )
