"""Checkpoints that let iterative jobs resume after an interruption."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import count

from pyspark.sql import SparkSession

from followgraph.sources import files
from followgraph.sources.versioned import VersionedTable

FINISHED_MARKER = "_FINISHED"


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """Fingerprint the files under the given paths or globs by name, size and modification time, without reading any."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    return tuple(
        files_df.selectExpr(
            "count(1)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


def progress_table(
    spark: SparkSession,
    output_dir: str,
    input_paths: Sequence[str],
    parameters: Sequence[object],
    schema: str,
) -> VersionedTable:
    """Return the checkpoint table under ``<output_dir>.progress``, where version n is the state after iteration n.

    The directory name is a hash of the input file metadata and parameters, so a run only resumes from a matching
    checkpoint. Runs completed with :func:`mark_finished` are never resumed.
    """
    run_key = repr(
        [list(input_paths), _fingerprint_files(spark, input_paths), list(parameters)]
    )
    prefix = f"{output_dir.rstrip('/')}.progress/{hashlib.sha256(run_key.encode()).hexdigest()[:16]}"
    run_number = next(
        i for i in count() if not files.exists(spark, f"{prefix}-{i}/{FINISHED_MARKER}")
    )
    return VersionedTable(spark, f"{prefix}-{run_number}", schema)


def mark_finished(progress: VersionedTable) -> None:
    """Record that the run has written its output, so the next run starts from scratch."""
    files.create_marker(progress.spark, f"{progress.folder}/{FINISHED_MARKER}")
