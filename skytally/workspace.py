"""Temporary folders, checkpointing and materialization on storage shared by all executors."""

import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skytally.session import default_settings
from skytally.sources.filesystem import temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are not reused once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, with a trailing slash."""
    return f"{get_checkpoint_dir(spark)}/skytally/{label}-{uuid.uuid4().hex}/"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new temporary path. The result has a trailing slash."""
    return output_dir.rstrip("/") + "/" if output_dir else new_temp_path(spark, label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small result to reliable storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to compressed Parquet and read it back. Use instead of :func:`checkpoint` for input-sized results."""
    return _write_and_read(df, new_temp_path(df.sparkSession, label))


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_to_parquet` whose tables are deleted when the block exits."""
    table_ids = itertools.count()
    with temporary_folder(
        spark, f"{get_checkpoint_dir(spark)}/skytally/{label}"
    ) as folder:
        yield lambda df: _write_and_read(df, f"{folder}/{next(table_ids)}")


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` reads directly from files, so that a retried task sees its rows in the same order."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
