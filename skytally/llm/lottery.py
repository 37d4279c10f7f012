"""Deterministic pseudorandom ranking of rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.skew import lookup_join, measure_bytes
from skytally.session import get_skew_threshold
from skytally.workspace import materialize_to_parquet


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def assign_random_ranks(
    rows: DataFrame, keys: Sequence[str], key_draws: DataFrame, group_sizes: DataFrame
) -> DataFrame:
    """Add ``number``, each row's zero-based rank within its group, ordered by the ``draw`` column.

    ``key_draws`` is a cheap-to-scan projection of the same rows' keys and draws, and ``group_sizes`` holds each
    group's ``count``. Keys must be non-null. ``rows`` is scanned and shuffled only once. Draws are uniform, so
    equal-width ranges split a skewed group into evenly sized slices, and no task sorts more than one slice.
    """
    skew_threshold = get_skew_threshold(rows.sparkSession, key_draws.count())
    num_slices = F.ceil(F.col("count") / skew_threshold).alias("slices")
    skewed_groups = group_sizes.filter(F.col("count") > skew_threshold).select(
        *keys, num_slices
    )
    skewed_groups_bytes = measure_bytes(skewed_groups)
    if not skewed_groups_bytes:
        return rows.withColumn("number", _row_number_in_group(keys))

    def assign_slices(df: DataFrame, how: str) -> DataFrame:
        slice_id = F.floor(F.col("draw") * F.coalesce("slices", F.lit(1)))
        return lookup_join(
            df, skewed_groups, keys, how, skewed_groups_bytes
        ).withColumn("slice", slice_id)

    slice_keys = [*keys, "slice"]
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("slice")) - F.col(
        "count"
    )
    slice_offsets = (
        assign_slices(key_draws, "inner")
        .groupBy(*slice_keys)
        .count()
        .select(*slice_keys, offset.alias("before"))
    )
    with_offsets = lookup_join(
        assign_slices(rows, "left"),
        materialize_to_parquet(slice_offsets, "slice-starts"),
        slice_keys,
        "left",
    )
    return with_offsets.select(
        *rows.columns,
        (F.coalesce("before", F.lit(0)) + _row_number_in_group(slice_keys)).alias(
            "number"
        )
    )


def _row_number_in_group(keys: Sequence[str]) -> Column:
    return (
        F.row_number().over(Window.partitionBy(*keys).orderBy("draw")).cast("long") - 1
    )
