"""Streaming file sources and helpers to replay archived tables as file streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from followgraph.sources import files
from followgraph.sources.tables import EVENT_SCHEMA


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(line)`` rows from text files as they arrive in a directory."""
    return _stream_reader(spark, files_per_batch).text(folder).toDF("line")


def event_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream follow events from Parquet files as they arrive in a directory."""
    return _stream_reader(spark, files_per_batch).schema(EVENT_SCHEMA).parquet(folder)


def _write_replay_files(
    df: DataFrame, folder: str, file_format: str, batches: int
) -> int:
    """Write files that a stream will read in row order, and return the number of files per micro-batch."""
    spark = df.sparkSession
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).save(
        folder, file_format
    )
    output_files = files.entries(spark, folder)
    # The file source orders files by modification time, but write tasks can finish in any order.
    for index, entry in enumerate(output_files):
        files.set_modification_time(
            spark, f"{folder}/{entry.name}", output_files[0].modified_millis + index
        )
    return max(1, math.ceil(len(output_files) / batches))


def replay_lines(lines: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Write archived lines, unchanged, to a new directory and stream them in about ``batches`` micro-batches."""
    return line_stream(
        lines.sparkSession,
        folder,
        _write_replay_files(lines.select("line"), folder, "text", batches),
    )


def replay_events(events: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Write archived events, unchanged, to a new directory and stream them in about ``batches`` micro-batches."""
    return event_stream(
        events.sparkSession,
        folder,
        _write_replay_files(events, folder, "parquet", batches),
    )
