"""Jobs that load text edge lists, count followers and export the graph as text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from followgraph.operators.adjacency import build_adjacency_lists
from followgraph.operators.degrees import follower_counts
from followgraph.operators.sampling import sample_edge_rows
from followgraph.plans.snapshot import measured, store
from followgraph.sources import files
from followgraph.sources.sinks import write_csv, write_lines, write_records, write_table
from followgraph.sources.text import (
    edge_line_class,
    parse_edges,
    read_edges,
    read_integers,
    read_lines,
)


def load_edges(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    quarantine_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Load a text edge list into a Parquet table, and quarantine malformed lines unchanged.

    With ``strict``, any malformed line fails the job before the table is written. Returns the table.
    """
    files.require_absent(spark, table_dir, quarantine_dir)
    lines = read_lines(spark, input_dir)
    bad_lines, get_metrics = measured(
        lines.where(edge_line_class().isin("short", "unreadable"))
    )
    write_lines(bad_lines, quarantine_dir)
    if strict and get_metrics()["rows"]:
        raise ValueError(
            f"{get_metrics()['rows']} bad edge lines; see {quarantine_dir}"
        )
    return write_table(parse_edges(lines, on_bad="drop"), table_dir)


def count_followers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    style: str = "csv",
    on_bad: str = "fail",
) -> DataFrame:
    """Count each account's followers in a text edge list and write ``id,followers`` lines.

    The ``tuple`` and ``row`` styles wrap each line in brackets. Returns ``(id, followers)`` read back from the output.
    """
    counts = follower_counts(read_edges(spark, input_dir, on_bad))
    write_records(counts, output_dir, style)
    return read_integers(spark, output_dir, "id", "followers", style=style)


def export_follower_counts(
    edges: DataFrame, outputs: Mapping[str, str], replace: bool = False
) -> None:
    """Compute follower counts once and write them to all ``outputs``, a mapping of record style to directory."""
    if not replace:
        files.require_absent(edges.sparkSession, *outputs.values())
    counts = store(follower_counts(edges))
    for style, output_dir in outputs.items():
        write_records(counts.frame, output_dir, style, replace)
    counts.discard()


def export_adjacency_lists(edges: DataFrame, output_dir: str) -> DataFrame:
    """Write one ``id,n1,n2,...`` line per account, overwriting any existing output.

    Returns ``(id, degree, neighbors)`` read back from the output.
    """
    adjacency_lists = build_adjacency_lists(edges).selectExpr(
        "id", "array_remove(array(neighbors), '') AS neighbors"
    )
    write_csv(adjacency_lists, output_dir, replace=True)
    lines = read_lines(edges.sparkSession, output_dir).selectExpr(
        "line", "split(line, ',', 2) AS fields"
    )
    return lines.selectExpr(
        "bigint(fields[0]) AS id",
        "bigint(octet_length(line) - octet_length(replace(line, ','))) AS degree",
        "coalesce(get(fields, 1), '') AS neighbors",
    )


def write_adjacency_lists(
    spark: SparkSession, input_dir: str, output_dir: str, on_bad: str = "fail"
) -> DataFrame:
    """Convert a text edge list to one ``id,n1,n2,...`` line per account, overwriting any existing output.

    Returns ``(id, degree, neighbors)`` read back from the output.
    """
    return export_adjacency_lists(
        store(read_edges(spark, input_dir, on_bad)).frame, output_dir
    )


def export_sampled_sources(
    edges: DataFrame, output_dir: str, rate: float, size: int, seed: int
) -> DataFrame:
    """Write each sampled edge's follower id, one per line, overwriting any existing output. Returns ``(id)``."""
    write_csv(
        sample_edge_rows(edges, rate, size, seed).select("src"),
        output_dir,
        replace=True,
    )
    return read_integers(edges.sparkSession, output_dir, "id")


def write_sampled_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rate: float = 0.3,
    size: int = 20,
    seed: int = 42,
    on_bad: str = "fail",
) -> DataFrame:
    """Select traversal sources by sampling a text edge list, which favors accounts with a high out-degree.

    Overwrites any existing output. Returns one ``(id)`` row per sampled line, read back from the output.
    """
    return export_sampled_sources(
        read_edges(spark, input_dir, on_bad), output_dir, rate, size, seed
    )
