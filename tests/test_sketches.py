"""Tests that approximate results match the exact results within their documented error bounds."""

import math

import pytest

from skytally.plans.inputs import WeatherData
from skytally.plans.sketches.preview import (
    estimate_monthly_means,
    sampled_country_means,
)
from skytally.plans.sketches.summaries import (
    approx_country_quantiles,
    approx_covered_city_hours,
    approx_frequent_conditions,
)
from skytally.sql_definitions import with_input_ctes
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_archive", "odd_archive"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns):
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def exact(data_dir, query, num_key_columns):
    return index_by_key(run_sql(data_dir, with_input_ctes(query))[1], num_key_columns)


def test_quantile_rank_error_is_within_two_percent(spark, data_dir):
    exact_values = exact(
        data_dir,
        """SELECT dataset, country, year, coalesce(month, 0), list_sort(list(value)) FROM samples
        WHERE dataset <> 'weather_description' GROUP BY dataset, country, year, ROLLUP (month)""",
        4,
    )
    estimates = index_by_key(
        collect_sorted_rows(approx_country_quantiles(spark, data_dir)), 4
    )
    assert estimates.keys() == exact_values.keys()
    for key, (values,) in exact_values.items():
        n, *quantiles = estimates[key]
        assert n == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = max(1, math.floor((probability - 0.02) * n))
            max_rank = min(n, math.ceil((probability + 0.02) * n))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_city_hours_are_within_four_percent(spark, data_dir):
    exact_counts = exact(
        data_dir,
        """SELECT country, year, coalesce(month, 0), count(*), count(DISTINCT (city, date_trunc('hour', utc_time)))
        FROM samples GROUP BY country, year, ROLLUP (month)""",
        3,
    )
    expected = {
        key: (n, pytest.approx(city_hours, rel=0.04))
        for key, (n, city_hours) in exact_counts.items()
    }
    assert (
        index_by_key(collect_sorted_rows(approx_covered_city_hours(spark, data_dir)), 3)
        == expected
    )


def assert_frequent_conditions(spark, data_dir):
    exact_counts = exact(
        data_dir,
        """SELECT country, text, count(*), sum(count(*)) OVER (PARTITION BY country) FROM samples
        WHERE dataset = 'weather_description' GROUP BY country, text""",
        2,
    )
    estimates = index_by_key(
        collect_sorted_rows(approx_frequent_conditions(spark, data_dir)), 2
    )
    assert estimates.keys() >= {
        key for key, (count, total) in exact_counts.items() if count >= 0.01 * total
    }
    for key, (estimate, sample_count) in estimates.items():
        count, total = exact_counts[key]
        assert sample_count == total
        assert count >= 0.005 * total
        assert abs(estimate - count) <= 0.005 * total


def test_frequent_conditions(spark, data_dir):
    assert_frequent_conditions(spark, data_dir)


def test_frequent_conditions_when_cardinality_far_exceeds_sketch_size(spark, archive):
    descriptions = (
        ["just frequent"] * 300
        + [f"rare {i}" for i in range(29_551)]
        + ["too rare"] * 149
    )
    rows = [("2016-01-01 00:00:00", "A", description) for description in descriptions]
    assert_frequent_conditions(
        spark, archive(city_attributes=[("A", "X", "UTC")], weather_description=rows)
    )


def test_sampled_means_are_within_five_standard_errors(spark, data_dir):
    exact_stats = exact(
        data_dir,
        """SELECT country, year, month, count(*), avg(value), stddev_pop(value) FROM samples
        WHERE dataset = 'temperature' AND value BETWEEN 180 AND 340 GROUP BY ALL""",
        3,
    )
    expected = {
        key: (
            n,
            min(n, 500),
            pytest.approx(
                mean, rel=0, abs=1e-9 + (n > 500) * 5 * stddev / math.sqrt(500)
            ),
        )
        for key, (n, mean, stddev) in exact_stats.items()
    }
    assert (
        index_by_key(collect_sorted_rows(sampled_country_means(spark, data_dir)), 3)
        == expected
    )


def test_sampling_is_independent_of_partitioning(spark, odd_archive):
    samples_df = WeatherData.from_tables(spark, odd_archive).samples("temperature")
    assert_rows_equal(
        estimate_monthly_means(samples_df.repartition(5), size=20),
        collect_sorted_rows(estimate_monthly_means(samples_df, size=20)),
    )
