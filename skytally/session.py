"""Spark session creation and configuration helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.skytally.broadcastBytes"
MAX_GROUP_ROWS_KEY = "spark.skytally.maxGroupRows"

# For tasks that buffer their whole input: Spark's default 128 MB Parquet split holds 30 million readings.
SMALL_SCAN_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

_NEGLIGIBLE_ROWS = 128

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """Create a session tuned for a single machine. On a cluster, use the session that spark-submit provides."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("skytally")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .config("spark.sql.files.openCostInBytes", "256k")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast.

    Returns -1 if Spark's automatic broadcast joins are disabled, which disables the library's broadcasts too.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 * 2**20)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to sort in a single task. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_skew_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows a key can have without skewing a shuffle of ``total_rows`` rows."""
    return min(
        max(total_rows // get_shuffle_partitions(spark), _NEGLIGIBLE_ROWS),
        get_max_group_rows(spark),
    )


def set_defaults(spark: SparkSession, settings: Mapping[str, str | int]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
