"""Join and grouping helpers that keep tasks balanced under data skew."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from skytally.session import (
    get_broadcast_threshold,
    get_max_group_rows,
    get_shuffle_partitions,
    get_skew_threshold,
)
from skytally.workspace import checkpoint, materialize_to_parquet

# Keys are counted in this many hash buckets per task, which bounds the result size at any key cardinality.
_BUCKETS_PER_TASK = 16

# Hash table overhead per row and per field, excluding variable-length data.
_ROW_BYTES, _FIELD_BYTES = 48, 16

# Bytes budgeted for one 64-bit Bloom filter word in a hash table.
_WORD_BYTES = 128


def estimated_broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    size_exprs = [str(_ROW_BYTES + _FIELD_BYTES * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def measure_bytes(df: DataFrame) -> int:
    """Evaluate :func:`estimated_broadcast_bytes` on ``df``. The result is 0 only if ``df`` is empty."""
    return df.agg(estimated_broadcast_bytes(df)).first()[0]


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join a fact table to a much smaller lookup table that may still be too large to broadcast.

    The lookup table is measured unless ``table_bytes`` is given. If it fits the broadcast threshold, the
    fact table is not shuffled. Otherwise this falls back to :func:`skew_join`.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    size_bytes = measure_bytes(lookup_df) if table_bytes is None else table_bytes
    if size_bytes <= get_broadcast_threshold(fact_df.sparkSession):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return skew_join(fact_df, lookup_df.hint("merge"), keys, how)


def bloom_anti_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join a fact table to a materialized lookup table, optimized for when most rows have no match.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead. Rows that
    the filter rules out skip the shuffle, and only possible matches go through the exact :func:`lookup_join`.
    """
    size_bytes = measure_bytes(lookup_df)
    threshold = get_broadcast_threshold(fact_df.sparkSession)
    if size_bytes <= threshold or threshold < _WORD_BYTES:
        return lookup_join(fact_df, lookup_df, keys, "left_anti", size_bytes)
    key_hash = F.xxhash64(
        *[F.col(key).cast(fact_df.schema[key].dataType) for key in keys]
    )
    word_index = F.pmod(
        F.shiftright("_hash", 12), F.lit(threshold // _WORD_BYTES)
    ).alias("_word")
    bit_mask = F.expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    bloom_df = checkpoint(
        lookup_df.withColumn("_hash", key_hash)
        .groupBy(word_index)
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    probed_df = (
        fact_df.withColumn("_hash", key_hash)
        .select("*", word_index)
        .join(F.broadcast(bloom_df), "_word", "left")
    )
    may_match = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    candidates_df = materialize_to_parquet(
        probed_df.filter(may_match).select(fact_df.columns), "candidates"
    )
    unmatched_df = probed_df.filter(~may_match).select(fact_df.columns)
    return lookup_join(
        candidates_df, lookup_df, keys, "left_anti", size_bytes
    ).unionByName(unmatched_df)


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Column | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table of any size, salting each hot key in proportion to its row count.

    Key frequencies are counted first, from ``fact_df`` or from ``census``, a cheaper source of the same keys.
    Only lookup rows that share a hot key's hash bucket are replicated. Fact rows are salted by ``spread_by``,
    or by default by their source partition ID, which also splits up duplicate rows.
    """
    spark = fact_df.sparkSession
    key_hash = F.xxhash64(
        *[F.col(key).cast(fact_df.schema[key].dataType) for key in keys]
    )
    bucket = F.pmod(key_hash, F.lit(_BUCKETS_PER_TASK * get_shuffle_partitions(spark)))
    bucket_counts = dict(
        (fact_df if census is None else census).groupBy(bucket).count().collect()
    )
    rows_per_task = _join_rows_per_task(spark, sum(bucket_counts.values()))
    salt_map_entries = [
        f"{bucket_id}L, {math.ceil(count / rows_per_task)}"
        for bucket_id, count in bucket_counts.items()
        if count > rows_per_task
    ]
    if not salt_map_entries:
        return fact_df.join(lookup_df, list(keys), how)
    num_salts = F.coalesce(
        F.try_element_at(F.expr(f"map({', '.join(salt_map_entries)})"), bucket),
        F.lit(1),
    )
    salt_source = F.spark_partition_id() if spread_by is None else F.hash(spread_by)
    salted_df = fact_df.withColumn("_salt", F.pmod(salt_source, num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the key values with more than one task's share of the rows. There are always fewer of them than tasks."""
    counts_df = checkpoint(df.groupBy(key).count())
    rows_per_task = _join_rows_per_task(
        df.sparkSession, counts_df.agg(F.sum("count")).first()[0] or 0
    )
    return [
        value for value, _ in counts_df.filter(F.col("count") > rows_per_task).collect()
    ]


def _join_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a join key is considered hot.

    Unlike a sort, a join streams its fact rows, so a large key matters only if it unbalances the shuffle.
    """
    return max(
        total_rows // get_shuffle_partitions(spark),
        get_skew_threshold(spark, total_rows),
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a materialized lookup table, salting hot keys based on precomputed row counts.

    ``lookup_df`` must have one row per key, with the key's number of fact rows in ``count_col``. A hot key
    gets one salt per task's share of fact rows, and only its lookup row is replicated. Hot keys cannot
    outnumber the tasks, so they are broadcast.

    ``how`` is ``inner`` or ``left``.
    """
    total_rows, max_key_rows = lookup_df.agg(F.sum(count_col), F.max(count_col)).first()
    rows_per_task = _join_rows_per_task(fact_df.sparkSession, total_rows or 0)
    if (max_key_rows or 0) <= rows_per_task:
        return fact_df.join(lookup_df, list(keys), how)
    num_salts = F.greatest(F.ceil(F.col(count_col) / rows_per_task), F.lit(1))
    hot_keys_df = lookup_df.filter(F.col(count_col) > rows_per_task).select(
        *keys, num_salts.alias("_salts")
    )
    salted_df = fact_df.join(F.broadcast(hot_keys_df), list(keys), "left")
    salted_df = salted_df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.coalesce("_salts", F.lit(1)))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt", "_salts")


class SkewSplit(NamedTuple):
    """Rows of groups small enough for one task to sort, rows of skewed groups, and the skewed row count."""

    ordinary: DataFrame
    crowded: DataFrame
    crowded_rows: int


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> SkewSplit:
    """Split the rows into unskewed and skewed groups. Computing the group sizes takes one pass over the data.

    This lets an operator use a plain window for most groups and reserve its more expensive, fully distributed
    algorithm for the few skewed ones. Skewed rows are materialized because such algorithms read them repeatedly.
    """
    group_sizes_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys_df = checkpoint(
        group_sizes_df.filter(
            F.col("_rows") > (max_rows or get_max_group_rows(df.sparkSession))
        )
    )
    skewed_row_count, size_bytes = hot_keys_df.agg(
        F.sum("_rows"), estimated_broadcast_bytes(hot_keys_df)
    ).first()
    if not skewed_row_count:
        return SkewSplit(df, df.filter(F.lit(False)), 0)
    unskewed_df, skewed_df = (
        lookup_join(df, hot_keys_df, keys, how, size_bytes)
        for how in ("left_anti", "left_semi")
    )
    return SkewSplit(
        unskewed_df, materialize_to_parquet(skewed_df, "crowded"), skewed_row_count
    )
