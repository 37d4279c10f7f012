"""Folder operations on any Spark-supported storage, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer option that makes Spark create the success marker when a write commits.
SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a success marker, meaning the job that wrote it completed."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a folder at ``prefix`` plus a random suffix, yield its path, and delete it on exit."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within the same file system. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def set_aside(spark: SparkSession, folder: str, table: str) -> None:
    """Soft-delete a folder, if it exists, by moving it to the ``_replaced`` folder next to the table."""
    if exists(spark, folder):
        move_folder(spark, folder, _unique_sibling_path(spark, table, "_replaced"))


@contextmanager
def publishing(spark: SparkSession, path: str, depth: int = 0) -> Iterator[str]:
    """Yield a staging path to write to, and move it to ``path`` once the block succeeds.

    Readers never see partially written output and jobs are safe to rerun. Previous output is moved to ``_replaced``.
    With ``depth``, only the staged partition folders at that depth replace their counterparts, one at a time.
    """
    staging_path = _unique_sibling_path(spark, path, "_drafts")
    yield staging_path
    _replace_folders(spark, staging_path, path, depth, table=path)


def _replace_folders(
    spark: SparkSession, source: str, target: str, depth: int, table: str
) -> None:
    if depth:
        create_folder(spark, target)
        for name in list_subfolders(spark, source):
            _replace_folders(
                spark, f"{source}/{name}", f"{target}/{name}", depth - 1, table
            )
    else:
        set_aside(spark, target, table)
        move_folder(spark, source, target)


def _unique_sibling_path(spark: SparkSession, path: str, hidden_folder: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    folder = f"{fs.makeQualified(hadoop_path).getParent()}/{hidden_folder}"
    create_folder(spark, folder)
    return f"{folder}/{uuid.uuid4().hex}-{hadoop_path.getName()}"
