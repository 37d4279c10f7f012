"""Exact discrete quantiles for groups of any size. Results are observed values, never interpolated."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.ranking import running_total
from skytally.operators.skew import lookup_join, split_skewed_groups
from skytally.workspace import checkpoint, materialize_to_parquet


def value_counts(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Count each value per group as ``copies``. Sensors repeat values, so the result is far smaller than the input."""
    return df.groupBy(*keys, value).agg(F.count("*").alias("copies"))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    value: str = "value",
) -> DataFrame:
    """Return each group's row count (``samples``) and one column per named percentile.

    Percentile P of n values is the ceil(P * n / 100)-th smallest (the nearest-rank method).
    """
    counts_df = materialize_to_parquet(value_counts(df, keys, value), "value-counts")
    cumulative_df = running_total(counts_df, keys, [F.col(value)], F.col("copies"))
    percentile_cols = [
        F.min(
            F.when(F.expr(f"running * 100 >= total * {percent}"), F.col(value))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.max("total").alias("samples"), *percentile_cols
    )


def with_median_and_mad(
    df: DataFrame, keys: Sequence[str], value: str = "value"
) -> DataFrame:
    """Add the group's row count (``samples``), ``median`` and median absolute deviation (``mad``) to each row.

    With an even number of values, the median is the lower of the middle two.
    """
    abs_deviation = F.abs(F.col(value) - F.col("median"))

    def add_stats(
        input_df: DataFrame, median_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        median_df = median_fn(input_df, keys, value, "median").drop("samples")
        mad_df = median_fn(
            median_df.withColumn("_distance", abs_deviation), keys, "_distance", "mad"
        )
        return mad_df.select(*df.columns, "samples", "median", "mad")

    unskewed_df, skewed_df, skewed_row_count = split_skewed_groups(df, keys)
    result = add_stats(unskewed_df, _median_by_window)
    return (
        result.union(add_stats(skewed_df, _median_by_counts))
        if skewed_row_count
        else result
    )


def _median_by_window(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)")
    return df.withColumns(
        {"samples": F.count("*").over(group_window), name: median.over(group_window)}
    )


def _median_by_counts(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    return lookup_join(
        df, checkpoint(exact_percentiles(df, keys, {name: 50}, value)), keys
    )
