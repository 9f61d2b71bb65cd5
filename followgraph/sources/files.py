"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory in a listing."""

    name: str
    size: int
    modified_millis: int


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths exists, so that a job fails before doing any work."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output {path} already exists")


def entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the entries visible to Spark readers, sorted by name. Return an empty list if the directory is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    all_entries = (
        FileEntry(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(
        entry for entry in all_entries if not entry.name.startswith(("_", "."))
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, millis, -1)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")
