"""Repartitioning helpers that scale the shuffle partition count with the input size.

When nearly every grouping key is unique, map-side aggregation saves nothing: each scan task buffers its
whole split, spills it, and shuffles wider rows than it read. Repartitioning first shuffles the raw rows
once, and later steps that group by the same keys, or a superset of them, need no further shuffle.
"""

import math

from pyspark.sql import DataFrame

from skytally.session import (
    SMALL_SCAN_PARTITIONS_CONF,
    set_defaults,
    get_shuffle_partitions,
)

# On-disk input bytes per task. A reading takes about 3 bytes in Parquet and 100 or more in memory.
_LEAST_BYTES = 64 * 2**10
_USUAL_BYTES = 2 * 2**20
_MOST_BYTES = 8 * 2**20

# Spark writes shuffles unbuffered up to this many partitions, so prefer larger partitions to exceeding it.
_UNBUFFERED_SHUFFLE_TASKS = 200

_UNKNOWN_SIZE = 2**63 - 1


def estimate_task_count(*dfs: DataFrame, copies: int = 1) -> int:
    """Estimate the tasks needed to group or sort the inputs, replicated ``copies`` times, without scanning them."""
    spark = dfs[0].sparkSession
    total_bytes = copies * sum(map(_input_bytes, dfs))
    usable_cores = min(
        total_bytes / _LEAST_BYTES, spark.sparkContext.defaultParallelism
    )
    target_tasks = min(
        total_bytes / _USUAL_BYTES,
        max(_UNBUFFERED_SHUFFLE_TASKS, get_shuffle_partitions(spark)),
    )
    return math.ceil(max(1, usable_cores, target_tasks, total_bytes / _MOST_BYTES))


def prepare_shuffle(*dfs: DataFrame, copies: int = 1) -> int:
    """Return :func:`estimate_task_count` for a shuffle, limiting the scan partition size if needed.

    The scan tasks of a buffered shuffle keep all their rows in memory, so the session defaults to small scan
    partitions unless a size is already configured. The setting is not restored, because Spark reads it only
    when the query runs.
    """
    num_tasks = estimate_task_count(*dfs, copies=copies)
    if num_tasks > _UNBUFFERED_SHUFFLE_TASKS:
        set_defaults(dfs[0].sparkSession, SMALL_SCAN_PARTITIONS_CONF)
    return num_tasks


def spread(df: DataFrame, *keys: str, copies: int = 1) -> DataFrame:
    """Hash-partition the rows by ``keys`` into :func:`estimate_task_count` partitions."""
    return df.repartition(prepare_shuffle(df, copies=copies), *keys)


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys``, sized like :func:`spread`. Sampling the boundaries takes an extra pass."""
    return df.repartitionByRange(prepare_shuffle(df), *keys)


def _input_bytes(df: DataFrame) -> int:
    """Estimate the input size in bytes. Non-file sources are capped because their estimates can be far too high."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        node_name = leaf.nodeName()
        has_size = node_name in (
            "LogicalRelation",
            "LogicalRDD",
            "LocalRelation",
            "Range",
        )
        size = int(str(leaf.stats().sizeInBytes())) if has_size else _UNKNOWN_SIZE
        if size >= _UNKNOWN_SIZE:
            total_bytes += get_shuffle_partitions(df.sparkSession) * _USUAL_BYTES
        else:
            total_bytes += (
                size
                if node_name == "LogicalRelation"
                else min(size, _UNBUFFERED_SHUFFLE_TASKS * _USUAL_BYTES)
            )
    return total_bytes
