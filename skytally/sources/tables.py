"""Parquet I/O for the raw archive and for the tables that jobs persist for downstream jobs."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.session import default_settings
from skytally.sources.filesystem import (
    SUCCESS_MARKER_CONF,
    is_complete,
    publishing,
    set_aside,
    list_subfolders,
)
from skytally.sources.layouts import LAYOUTS

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 48}


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw dataset from the archive at ``{data_dir}/{name}.parquet``."""
    return spark.read.schema(LAYOUTS[name].schema).parquet(f"{data_dir}/{name}.parquet")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which write tasks keep one file open per partition instead of buffering and sorting rows."""
    return default_settings(spark, _CONCURRENT_WRITERS_CONF)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    with publishing(df.sparkSession, path) as staging_path, unsorted_writes(
        df.sparkSession
    ):
        df.write.options(**options).partitionBy(*partition_by).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the table partitions present in ``df``, leaving all others unchanged."""
    with publishing(
        df.sparkSession, path, depth=len(partition_by)
    ) as staging_path, unsorted_writes(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(staging_path)


class BatchTable:
    """A table written in numbered batches, with one folder per batch.

    A batch is visible to readers only once it is complete, and rewriting a batch replaces it. Writes are
    therefore idempotent: retrying an interrupted batch neither loses nor duplicates rows. Batches are
    either full snapshots of the table (:meth:`latest`) or appends to it (:meth:`all_rows`).
    """

    _PREFIX = "batch-"

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def write(
        self,
        batch: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> None:
        """Write ``df`` as one batch, first moving aside any output from a previous attempt."""
        set_aside(self._spark, self.folder(batch), self._path)
        df.write.options(**SUCCESS_MARKER_CONF, **options).partitionBy(
            *partition_by
        ).parquet(self.folder(batch))

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of complete batches in ascending order. Only the latest batches can be incomplete."""
        folder_names = [
            name
            for name in list_subfolders(self._spark, self._path)
            if name.startswith(self._PREFIX)
        ]
        batch_ids = sorted(
            int(name.removeprefix(self._PREFIX)) for name in folder_names
        )
        batch_ids = [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]
        while batch_ids and not is_complete(self._spark, self.folder(batch_ids[-1])):
            batch_ids.pop()
        return batch_ids

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest complete batch."""
        return self._read(self.batches(before)[-1:])

    def all_rows(self, before: int | None = None) -> DataFrame:
        """Read all complete batches."""
        return self._read(self.batches(before))

    def folder(self, batch: int) -> str:
        """Return the path of a batch's folder."""
        return f"{self._path}/{self._PREFIX}{batch:08d}"

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self.folder, batch_ids)
        )
