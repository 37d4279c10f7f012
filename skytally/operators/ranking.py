"""Ranking and running totals within groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.skew import lookup_join, split_skewed_groups
from skytally.session import get_max_group_rows
from skytally.workspace import checkpoint, materialize_to_parquet

_SLICES_PER_TASK = 4

# Below this many rows, the overhead of launching a task outweighs the benefit.
_MIN_TASK_SIZE = 512


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return at most the first ``k`` rows of each group, with their 1-based ``position``.

    Each task shuffles only its local top ``k`` per group, so group size does not matter. Spark applies
    this optimization only up to ``windowGroupLimitThreshold``; for larger ``k``, groups are ranked in full.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rank_within_group(df, keys, order_by).filter(F.col("position") <= k)
        return ranked_df.select(*df.columns, F.col("position").cast("int"))
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def rank_within_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    max_rows: int | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group (``position``) and the ``group_size``."""
    ranked_df = running_total(df, keys, order_by, F.lit(1), max_rows)
    return ranked_df.withColumnsRenamed({"running": "position", "total": "group_size"})


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    weight: Column,
    max_rows: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each ordered group (``running``) and the group's ``total``.

    Groups larger than ``max_rows`` (by default the session's limit) are sorted in range-partitioned slices.
    The input is read more than once, so checkpoint it first if it is expensive to compute or contains
    floating-point sums, whose last digit can vary between evaluations.
    """
    max_rows = max_rows or get_max_group_rows(df.sparkSession)
    unskewed_df, skewed_df, skewed_row_count = split_skewed_groups(df, keys, max_rows)
    result = unskewed_df.withColumns(
        {
            "running": _cumulative_sum(weight, keys, order_by),
            "total": F.sum(weight).over(Window.partitionBy(*keys)),
        }
    )
    if skewed_row_count:
        num_slices = math.ceil(
            _SLICES_PER_TASK * skewed_row_count / max(max_rows, _MIN_TASK_SIZE)
        )
        result = result.unionByName(
            _running_total_in_slices(skewed_df, keys, order_by, weight, num_slices)
        )
    return result.select(*df.columns, "running", "total")


def _running_total_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    weight: Column,
    num_slices: int,
) -> DataFrame:
    """Compute a distributed prefix sum: sum within ordered slices, then add the total of the preceding slices."""
    # Break ties by row ID in the materialized table, so that large runs of duplicates are split too.
    indexed_df = df.withColumn("_slice", F.monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(
        num_slices, *keys, *order_by, "_slice"
    )
    # Range boundaries come from a random sample. Materialize so that both reads below see the same slices.
    sliced_df = materialize_to_parquet(
        partitioned_df.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    slice_keys = [*keys, "_slice"]
    slice_totals_df = sliced_df.groupBy(*slice_keys).agg(F.sum(weight).alias("_weight"))
    offsets_df = slice_totals_df.select(
        *slice_keys,
        (
            _cumulative_sum(F.col("_weight"), keys, [F.col("_slice")])
            - F.col("_weight")
        ).alias("_before"),
        F.sum("_weight").over(Window.partitionBy(*keys)).alias("total"),
    )
    joined_df = lookup_join(sliced_df, checkpoint(offsets_df), slice_keys)
    running_sum = F.col("_before") + _cumulative_sum(weight, slice_keys, order_by)
    return joined_df.withColumn("running", running_sum).drop("_slice", "_before")


def _cumulative_sum(
    weight: Column, keys: Sequence[str], order_by: Sequence[Column]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window)
