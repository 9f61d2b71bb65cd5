"""Report inputs: load tables from a data directory in the format each job expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators.kmeans import collect_centroids
from followgraph.plans.scratch import scratch_folder
from followgraph.sources.sinks import write_lines
from followgraph.sources.tables import read_table
from followgraph.sources.text import parse_centroids, parse_edges, parse_points


def read_stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored graph as ``(src, dst)``, including nulls, duplicates and self-loops."""
    return read_table(spark, data_dir, "follow_edges")


def follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the follow and unfollow events logged since the graph was stored."""
    return read_table(spark, data_dir, "follow_events")


def source_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source accounts for graph searches as ``(id)``."""
    return read_table(spark, data_dir, "source_accounts")


def start_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial PageRank weights as ``(id, pr)``."""
    return read_table(spark, data_dir, "start_ranks")


def read_crawled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled edges as ``(src, dst)``, dropping malformed lines."""
    return parse_edges(read_table(spark, data_dir, "edge_lines"), on_bad="drop")


def read_reported_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the follower counts reported on profile pages as ``(id, value)``, dropping malformed lines."""
    return parse_points(read_table(spark, data_dir, "count_lines"), on_bad="drop")


def centroid_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the archived lines of a named centroid set."""
    return read_table(spark, data_dir, "centroid_lines").where(F.col("folder") == name)


def read_named_centroids(spark: SparkSession, data_dir: str, name: str) -> list[float]:
    """Return the distinct, valid centroids of a named set in ascending order."""
    return collect_centroids(
        parse_centroids(centroid_lines(spark, data_dir, name), on_bad="drop")
    )


def unpack_archive(archive_df: DataFrame, folder: str | None = None) -> str:
    """Write an archive table's lines, unchanged, as text input for a job and return the directory path."""
    folder = folder or scratch_folder(archive_df.sparkSession, "input")
    write_lines(archive_df.select("line"), folder)
    return folder


def stage_text_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Stage an archive table's lines as text files in a scratch directory and return its path."""
    return unpack_archive(read_table(spark, data_dir, table_name))


def new_output_folder(spark: SparkSession) -> str:
    """Return a new scratch path for job output that a report reads back."""
    return scratch_folder(spark, "output")
