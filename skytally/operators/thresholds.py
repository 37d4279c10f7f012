"""Filtering groups by minimum row count."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.statistics import Keys


def count_per_group(
    df: DataFrame, keys: Keys, count_col: str, min_count: int = 1
) -> DataFrame:
    """Return the groups with at least ``min_count`` rows, with their row count in ``count_col``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) >= min_count)
    )


def groups_with_all_members(
    df: DataFrame,
    keys: Keys,
    member_col: Column,
    required_members: Collection[object],
    min_count: int = 1,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return the groups with at least ``min_count`` rows for every required member (relational division).

    Each member has its own conditional count, so this takes one shuffle, including any extra ``aggregates``.
    """
    if not required_members:
        raise ValueError("At least one member must be required.")
    lowest_count = F.array_min(
        F.array(*[F.count_if(member_col == member) for member in required_members])
    )
    counts_df = df.groupBy(*keys).agg(lowest_count.alias("_scarcest"), *aggregates)
    return counts_df.filter(F.col("_scarcest") >= min_count).drop("_scarcest")
