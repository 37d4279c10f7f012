"""Test distributed operators against brute-force references on the default and large-scale code paths."""

import itertools
import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.operators.columns import nest, unnest
from skytally.operators.neighbours import assign_cells, nearest_neighbours
from skytally.operators.quantiles import exact_percentiles, with_median_and_mad
from skytally.operators.ranking import rank_within_group, top_k_per_group
from skytally.operators.sampling import sample_without_replacement
from skytally.operators.sequences import (
    asof_join,
    equal_value_runs,
    consecutive_intervals,
    trailing_stats,
)
from skytally.operators.skew import lookup_join, split_skewed_groups, skew_join
from skytally.operators.statistics import (
    group_mean,
    group_mode,
    group_stats,
    merge_means,
    merge_stats,
)
from skytally.session import BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

SERIES_SCHEMA = "key string, second long, value double"
GROUP_SIZES = {"hot": 400, "plain": 40, "few": 3, "one": 1}


def series(seed, values=6):
    rng = random.Random(seed)
    keys = Counter(GROUP_SIZES).elements()
    return [
        (key, rng.randrange(-300, 300), float(rng.randrange(values))) for key in keys
    ]


def group_rows_by_key(rows):
    return {key: [row[1:] for row in rows if row[0] == key] for key in GROUP_SIZES}


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["ordinary", "huge"])
def either_scale(spark, request):
    with settings(spark, request.param):
        yield spark


def test_ranks_have_no_gaps_or_duplicates(either_scale):
    rows = series(1) + [("hot", 0, 3.0)] * 200
    expected = [
        (key, *row, position, len(group))
        for key, group in group_rows_by_key(rows).items()
        for position, row in enumerate(
            sorted(group, key=lambda row: (-row[1], row[0])), 1
        )
    ]
    df = either_scale.createDataFrame(rows, SERIES_SCHEMA)
    assert_rows_equal(
        rank_within_group(df, ["key"], [F.desc("value"), F.asc("second")]), expected
    )


@pytest.mark.parametrize("k", [3, 1001])
def test_top_k_matches_first_k_ranked_rows(spark, k):
    df = spark.createDataFrame(series(2) * 3, SERIES_SCHEMA)
    order_by = [F.desc("value"), F.asc("second")]
    expected_df = (
        rank_within_group(df, ["key"], order_by)
        .filter(F.col("position") <= k)
        .drop("group_size")
    )
    assert_rows_equal(
        top_k_per_group(df, ["key"], order_by, k), collect_sorted_rows(expected_df)
    )


def test_percentiles_are_order_statistics(either_scale):
    rows = series(3, values=90)
    percents = {"low": 1, "middle": 50, "high": 95, "top": 100}
    sorted_values = {
        key: sorted(value for _, value in group)
        for key, group in group_rows_by_key(rows).items()
    }
    expected = [
        (
            key,
            len(values),
            *[
                values[-(-percent * len(values) // 100) - 1]
                for percent in percents.values()
            ],
        )
        for key, values in sorted_values.items()
    ]
    assert_rows_equal(
        exact_percentiles(
            either_scale.createDataFrame(rows, SERIES_SCHEMA), ["key"], percents
        ),
        expected,
    )


def test_median_and_mad(either_scale):
    rows, expected = series(4, values=90), []
    for key, group in group_rows_by_key(rows).items():
        median = statistics.median_low(value for _, value in group)
        mad = statistics.median_low(abs(value - median) for _, value in group)
        expected += [(key, *row, len(group), median, mad) for row in group]
    assert_rows_equal(
        with_median_and_mad(either_scale.createDataFrame(rows, SERIES_SCHEMA), ["key"]),
        expected,
    )


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_intervals_span_block_boundaries(spark, block):
    rows = series(5)
    expected = [
        (key, *pair)
        for key, group in group_rows_by_key(rows).items()
        for pair in itertools.pairwise(sorted({second for second, _ in group}))
    ]
    assert_rows_equal(
        consecutive_intervals(
            spark.createDataFrame(rows, SERIES_SCHEMA), ["key"], block
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("block", "min_length"), [(1, 3), (5, 1), (5, 2), (16, 4), (10_000, 3)]
)
def test_runs_span_block_boundaries(spark, block, min_length):
    rows = list({row[:2]: row for row in series(6, values=2)}.values())
    expected = []
    for key, group in group_rows_by_key(rows).items():
        for value, run in itertools.groupby(sorted(group), key=lambda row: row[1]):
            seconds = [second for second, _ in run]
            if len(seconds) >= min_length:
                expected.append((key, seconds[0], seconds[-1], len(seconds), value))
    assert_rows_equal(
        equal_value_runs(
            spark.createDataFrame(rows, SERIES_SCHEMA), ["key"], min_length, block
        ),
        expected,
    )


@pytest.mark.parametrize("period", [1, 10, 10_000])
def test_trailing_window_excludes_lower_bound(spark, period):
    rows, expected = series(7, values=90), []
    for key, group in group_rows_by_key(rows).items():
        for end in {second for second, _ in group}:
            values = [value for second, value in group if end - period < second <= end]
            expected.append(
                (
                    key,
                    end,
                    len(values),
                    statistics.fmean(values),
                    min(values),
                    max(values),
                )
            )
    assert_rows_equal(
        trailing_stats(spark.createDataFrame(rows, SERIES_SCHEMA), ["key"], period),
        expected,
    )


@pytest.mark.parametrize(("tolerance", "block"), [(0, 5), (3, 1), (12, 40)])
def test_asof_join_matches_latest_row_within_tolerance(either_scale, tolerance, block):
    left = series(8)
    right = list({row[:2]: row for row in series(9)[200:]}.values())
    right_by_key = group_rows_by_key(right)
    expected = []
    for key, second, value in left:
        candidates = [
            right_row
            for right_row in right_by_key[key]
            if 0 <= second - right_row[0] <= tolerance
        ]
        expected.append((key, second, value, *max(candidates, default=(None, None))))
    input_dfs = [
        either_scale.createDataFrame(rows, SERIES_SCHEMA) for rows in (left, right)
    ]
    joined_df = asof_join(*input_dfs, ["key"], tolerance, block)
    assert_rows_equal(
        joined_df.selectExpr(
            "key", "second", "value", "match.second AS at", "match.value AS found"
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(either_scale, how):
    fact_df = either_scale.createDataFrame([*series(10), (None, 0, 0.0)], SERIES_SCHEMA)
    lookup_df = either_scale.createDataFrame(
        [("hot", 1), ("hot", 2), ("few", 3), (None, 4)], "key string, entry int"
    )
    assert_rows_equal(
        lookup_join(fact_df, lookup_df, ["key"], how),
        collect_sorted_rows(fact_df.join(lookup_df, "key", how)),
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    fact_df = spark.createDataFrame(series(11), SERIES_SCHEMA)
    schema = "key string, notes array<string>"
    small_df, large_df = (
        spark.createDataFrame([("hot", ["x" * size])], schema) for size in (1, 999)
    )
    with settings(spark, {BROADCAST_BYTES_KEY: "500"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(fact_df, small_df, ["key"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(fact_df, large_df, ["key"])
        )


def test_only_groups_over_row_limit_are_skewed(spark):
    df = spark.createDataFrame(series(12), SERIES_SCHEMA)
    assert split_skewed_groups(df, ["key"]).crowded_rows == 0
    with settings(spark, {MAX_GROUP_ROWS_KEY: "40"}):
        regular_df, skewed_df, skewed_row_count = split_skewed_groups(df, ["key"])
    assert_rows_equal(skewed_df.groupBy("key").count(), [("hot", 400)])
    assert (regular_df.count(), skewed_row_count) == (44, 400)


@pytest.mark.parametrize(("level", "spread"), [(0, 50), (1e6, 1e-4), (280.1, 0)])
def test_merged_stats_match_pooled_stats(spark, level, spread):
    rng = random.Random(13)
    rows = [
        (key, second % 9, rng.gauss(level, spread)) for key, second, _ in series(13)
    ]
    values_by_key = {
        key: [value for _, value in group]
        for key, group in group_rows_by_key(rows).items()
    }
    expected = [
        (
            key,
            len(values),
            statistics.fmean(values),
            statistics.pstdev(values),
            min(values),
            max(values),
        )
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(
        merge_stats(
            group_stats(spark.createDataFrame(rows, SERIES_SCHEMA), ["key", "second"]),
            ["key"],
        ),
        expected,
    )


def test_merged_means_match_pooled_means(spark):
    df = spark.createDataFrame(series(14), SERIES_SCHEMA)
    merged_df = merge_means(group_mean(df, ["key", "second"]), ["key"]).drop(
        "summaries"
    )
    assert_rows_equal(merged_df, collect_sorted_rows(group_mean(df, ["key"])))


def test_mode_breaks_ties_by_smallest_code_point(spark):
    values = ["\U0001f327", "\U0001f327", "\uff21", "\uff21", "A"]
    df = spark.createDataFrame(
        [("key", value) for value in values], "key string, value string"
    )
    assert_rows_equal(group_mode(df, ["key"]), [("key", "\uff21", 5, 3)])


def test_nest_unnest_round_trip(spark):
    df = spark.createDataFrame(series(15), SERIES_SCHEMA)
    struct_fields = {"reading": {"at": "second", "value": "value"}}
    nested_df = nest(df, struct_fields)
    assert nested_df.dtypes == [
        ("key", "string"),
        ("reading", "struct<at:bigint,value:double>"),
    ]
    assert_rows_equal(unnest(nested_df, struct_fields), collect_sorted_rows(df))


def test_samples_follow_hypergeometric_distribution(spark):
    item_counts = {"a": 1, "b": 3, "c": 16}
    num_groups = 3000
    sample_size = 5
    rows = [
        (group, item, count)
        for group in range(num_groups)
        for item, count in item_counts.items()
    ]
    counts_df = spark.createDataFrame(rows, "group int, item string, copies long")
    sample_counts = Counter(
        collect_sorted_rows(
            sample_without_replacement(counts_df, ["group"], sample_size)
        )
    )
    assert all(
        sum(sample_counts[group, item] for item in item_counts) == sample_size
        for group in range(num_groups)
    )
    for item, count in item_counts.items():
        histogram = Counter(sample_counts[group, item] for group in range(num_groups))
        for k in range(sample_size + 1):
            probability = (
                math.comb(count, k)
                * math.comb(20 - count, sample_size - k)
                / math.comb(20, sample_size)
            )
            assert abs(histogram[k] - num_groups * probability) <= 4.5 * math.sqrt(
                num_groups * probability
            )


@pytest.mark.parametrize(
    ("count", "cell_size"), [(0, 16), (1, 16), (4, 16), (12, 2), (600, 1024)]
)
def test_nearest_neighbours_are_exact_when_all_points_fit_in_one_cell(
    spark, count, cell_size
):
    vectors = np.random.default_rng(count).normal(280, [9, 4, 1, 1], (count, 4)).round()
    vectors = np.unique(vectors, axis=0)
    names = [f"point {i:03d}" for i in range(len(vectors))]
    expected = [
        (name, position, neighbour, float(distance))
        for name, vector in zip(names, vectors)
        for position, (distance, neighbour) in enumerate(
            sorted(zip(np.linalg.norm(vectors - vector, axis=1), names))[1:6], 1
        )
    ]
    points_df = spark.createDataFrame(
        list(zip(names, vectors.tolist())), "name string, point array<double>"
    )
    assert_rows_equal(nearest_neighbours(points_df, "name", 5, cell_size), expected)


def test_approximate_nearest_neighbours_have_balanced_cells_and_high_recall(spark):
    vectors = np.random.default_rng(0).normal(280, [25, 12, 4, *[1] * 9], (6000, 12))
    rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    points_df = spark.createDataFrame(rows, "name string, point array<double>")
    cell_sizes_df = (
        assign_cells(points_df, curves=3, cell_size=100)
        .groupBy("curve", "cell")
        .count()
    )
    assert_rows_equal(cell_sizes_df.groupBy("count").count(), [(100, 3 * 60)])

    neighbours = nearest_neighbours(points_df, "name", 5, cell_size=100).collect()
    kth_distances = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
        for vector in vectors
    ]
    assert (
        len({(row.name, row.neighbour) for row in neighbours})
        == len(neighbours)
        == 5 * len(vectors)
    )
    assert (
        np.mean(
            [row.distance <= kth_distances[int(row.name)] + 1e-9 for row in neighbours]
        )
        > 0.95
    )


def test_nearest_neighbours_handle_many_duplicate_points(spark):
    rows = [(f"copy {i}", [280.0, 290.0]) for i in range(300)] + [
        ("far", [283.0, 294.0])
    ]
    neighbours_df = nearest_neighbours(
        spark.createDataFrame(rows, "name string, point array<double>"), "name", 5, 32
    )
    summary_df = neighbours_df.groupBy("name").agg(
        F.count_distinct("neighbour"), F.min("distance"), F.max("distance")
    )
    assert_rows_equal(
        summary_df,
        [(name, 5, *[5.0 if name == "far" else 0.0] * 2) for name, _ in rows],
    )


def test_skew_join_distributes_hot_key_from_single_input_partition(spark):
    fact_df = spark.range(3000, numPartitions=1).selectExpr(
        "if(id < 2000, 0, id) AS key", "id"
    )
    lookup_df = spark.range(2500).selectExpr("id AS key", "-id AS value")
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = skew_join(
            fact_df,
            lookup_df,
            ["key"],
            spread_by=F.col("id"),
            census=fact_df.select("key"),
        )
        assert_rows_equal(
            joined_df, collect_sorted_rows(fact_df.join(lookup_df, "key"))
        )
        assert (
            max(
                Counter(
                    collect_sorted_rows(joined_df.select(F.spark_partition_id()))
                ).values()
            )
            < 700
        )
