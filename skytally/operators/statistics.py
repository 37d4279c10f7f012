"""Per-group statistics, and partial aggregates that can be merged without the raw samples."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = Sequence[Column | str]

STATISTICS = ("mean", "stdev", "min", "max")

# Means of decimal readings often end in exactly .5, where floating-point noise on a retry could round them
# the other way and send them to another partition. This offset moves the rounding boundary off those values.
_OFF_GRID_OFFSET = math.pi / 100


def group_stats(df: DataFrame, keys: Keys, value_col: str = "value") -> DataFrame:
    """Compute ``samples``, ``mean``, population ``stdev``, ``min`` and ``max`` per group in one pass."""
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("samples"),
        F.avg(value_col).alias("mean"),
        F.stddev_pop(value_col).alias("stdev"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )


def merge_stats(
    partials_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial results of :func:`group_stats` into the statistics of their pooled samples.

    ``extra_aggs`` are additional aggregates that can be reapplied to their own output, such as ``sum(n) AS n``.

    Sums of squares around zero suffer catastrophic cancellation when the variance is small. So the partials
    are first summed around an integer anchor near their mean, which allows map-side aggregation however
    many there are, and only those few sums are then recentred on the group's mean.
    """
    n = F.col("samples")
    mean = F.col("mean")
    anchor = F.col("_anchor")
    common_aggs = [F.min("min").alias("min"), F.max("max").alias("max"), *extra_aggs]
    anchored_df = (
        partials_df.withColumn("_anchor", F.rint(mean + _OFF_GRID_OFFSET))
        .groupBy(*keys, "_anchor")
        .agg(
            F.sum(n).alias("samples"),
            F.sum(n * (mean - anchor)).alias("_sum"),
            F.sum(n * (F.col("stdev") ** 2 + (mean - anchor) ** 2)).alias("_squares"),
            *common_aggs,
        )
    )
    window = Window.partitionBy(*keys)
    with_mean_df = anchored_df.withColumn(
        "mean", F.sum(n * anchor + F.col("_sum")).over(window) / F.sum(n).over(window)
    )
    sum_squares = F.sum(
        F.col("_squares") + (anchor - mean) * (2 * F.col("_sum") + n * (anchor - mean))
    )
    stdev = F.when((F.min("min") == F.max("max")) | (sum_squares < 0), 0.0).otherwise(
        F.sqrt(sum_squares / F.sum(n))
    )
    return with_mean_df.groupBy(*keys).agg(
        F.sum(n).alias("samples"),
        F.max(mean).alias("mean"),
        stdev.alias("stdev"),
        *common_aggs,
    )


def group_mean(df: DataFrame, keys: Keys, value_col: str = "value") -> DataFrame:
    """Compute the count (``samples``), sum (``total``) and ``mean`` per group."""
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("samples"),
        F.sum(value_col).alias("total"),
        F.avg(value_col).alias("mean"),
    )


def merge_means(partials_df: DataFrame, keys: Keys) -> DataFrame:
    """Merge (``samples``, ``mean``) rows into the :func:`group_mean` of their pooled samples.

    ``summaries`` counts the rows that were merged.
    """
    sample_count = F.sum("samples")
    total = F.sum(F.col("samples") * F.col("mean"))
    return partials_df.groupBy(*keys).agg(
        F.count("*").alias("summaries"),
        sample_count.alias("samples"),
        total.alias("total"),
        F.try_divide(total, sample_count).alias("mean"),
    )


def group_range(df: DataFrame, keys: Keys, value_col: str = "value") -> DataFrame:
    """Compute the minimum (``low``), maximum (``high``) and range (``spread``, 0 for a single value) per group."""
    low, high = F.min(value_col), F.max(value_col)
    return df.groupBy(*keys).agg(
        low.alias("low"), high.alias("high"), (high - low).alias("spread")
    )


def group_mode(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Compute the mode (the smallest value on a tie), row count (``rows``) and ``distinct_values`` per group.

    Values are counted first, so no task holds more than one candidate per key.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    most_frequent = F.min(F.struct((-F.col("_count")).alias("rarity"), value_col))
    return counts_df.groupBy(*keys).agg(
        most_frequent[value_col].alias(value_col),
        F.sum("_count").alias("rows"),
        F.count("*").alias("distinct_values"),
    )
