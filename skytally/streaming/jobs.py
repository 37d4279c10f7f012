"""Streaming job lifecycle and exactly-once sinks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.session import (
    SMALL_SCAN_PARTITIONS_CONF,
    default_settings,
    get_shuffle_partitions,
)
from skytally.sources.change_log import ChangeLog, ClusteringSpec

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_STATE_PARTITIONS = 8


@dataclass(frozen=True)
class StreamJob:
    """Configured stream writers and a function that reads their output so far.

    A job resumes from its checkpoint, so it can be stopped and restarted any number of times.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="1 minute"``.

        Unless the session overrides it, state is stored in RocksDB, since it is never evicted, with one
        partition per core, since every partition commits in every micro-batch. Both settings are fixed on
        the first start, so the core count is the maximum that the application can scale to.
        """
        num_partitions = _get_state_partitions(self.spark)
        state_conf = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.shuffle.partitions": num_partitions,
        }
        with default_settings(self.spark, state_conf):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        # Keep scan partitions small: an aggregate with a string buffer sorts its task's entire input.
        with default_settings(self.spark, SMALL_SCAN_PARTITIONS_CONF):
            queries = self.start(availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()


def create_foreach_batch_job(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Create a job that calls ``process_batch`` with each micro-batch's new rows (updated rows for an aggregate) and ID.

    The micro-batch is persisted, so it is computed only once. After a failure it is replayed with the
    same ID, so ``process_batch`` should write to tables that are idempotent by batch ID.
    """

    def process_persisted_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_persisted_batch
    )
    return StreamJob(
        stream_df.sparkSession,
        [writer.option("checkpointLocation", f"{folder}checkpoints")],
        read_result,
    )


def create_upsert_job(
    agg_df: DataFrame,
    keys: Sequence[str],
    clustering: ClusteringSpec,
    folder: str,
    table_name: str,
) -> StreamJob:
    """Create a job that upserts the changed rows of a streaming aggregate into ``{folder}{table_name}``."""
    table = ChangeLog(
        agg_df.sparkSession,
        folder + table_name,
        agg_df.schema.toDDL(),
        clustering,
        replace_by=keys,
    )
    return create_foreach_batch_job(
        agg_df,
        folder,
        lambda batch_df, batch_id: table.write(batch_id, batch_df),
        table.read,
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_state_partitions(spark: SparkSession) -> int:
    """Return the state partition count, based on the application's maximum cores or, if unbounded, its shuffle partitions."""
    cores = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return cores
    max_executors = int(spark.conf.get("spark.dynamicAllocation.maxExecutors", "0"))
    return max(
        cores,
        max_executors * int(spark.conf.get("spark.executor.cores", "1"))
        or get_shuffle_partitions(spark),
    )
