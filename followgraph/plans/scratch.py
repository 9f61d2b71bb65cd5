"""Manage scratch folders in the shared storage configured by ``spark.checkpoint.dir``.

Intermediate results are written to shared storage so that they survive executor loss. This is the only module that
deletes data, and it only deletes folders created by this process.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from followgraph.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_owned_folders: set[str] = set()
_current_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def _register_folder(folder: str) -> str:
    _owned_folders.add(folder)
    if (scope_folders := _current_scope.get()) is not None:
        scope_folders.append(folder)
    return folder


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="followgraph-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory in shared storage, configuring it if it is not yet set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if shared_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(shared_dir or _temporary_folder())
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Register and return a unique scratch path without creating the folder."""
    return _register_folder(f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex}")


def reliable_checkpoint(df: DataFrame) -> tuple[DataFrame, str]:
    """Checkpoint a DataFrame to shared storage, and return it with its scratch folder."""
    application_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    # Spark never deletes checkpoints by default, and their paths are only exposed through the JVM API.
    return checkpointed, _register_folder(
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )


def checkpoint_folder(rdd: RDD) -> str:
    """Register and return the scratch folder of an RDD that this process has just checkpointed."""
    return _register_folder(rdd.getCheckpointFile())


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder created by this process."""
    if folder not in _owned_folders:
        raise ValueError(f"{folder} is not a scratch folder of this process")
    _owned_folders.remove(folder)
    fs, path = files.resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders this thread creates within the context, and delete them on exit.

    DataFrames are evaluated lazily and may read those folders, so write or collect them before exiting.
    """
    scope_folders: list[str] = []
    token = _current_scope.set(scope_folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in _owned_folders.intersection(scope_folders):
            discard(spark, folder)
