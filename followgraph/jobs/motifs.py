"""Jobs that find two-hop paths and triangles in text edge lists."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators.edges import filter_max_id
from followgraph.operators.paths import open_two_hop_paths, two_hop_paths
from followgraph.operators.triangles import count_closed_walks
from followgraph.plans.snapshot import measured, store
from followgraph.sources import files
from followgraph.sources.sinks import write_csv
from followgraph.sources.text import read_edges, read_integers

log = logging.getLogger(__name__)

# Below this many paths per edge, broadcasting the edges costs more than shuffling the paths.
MANY_PATHS_PER_EDGE = 20


def list_two_hop_paths(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    ids_below: int | None = None,
    on_bad: str = "fail",
) -> DataFrame:
    """Write a ``src,mid,dst`` line for every two-hop path, including duplicates and paths that return to the start.

    Returns the paths read back from the output.
    """
    files.require_absent(spark, output_dir)
    edges = filter_max_id(
        read_edges(spark, input_dir, on_bad), ids_below, inclusive=False
    )
    write_csv(two_hop_paths(edges), output_dir)
    return read_integers(spark, output_dir, "src", "mid", "dst")


def _write_counts(counts: DataFrame, output_dir: str) -> DataFrame:
    write_csv(counts, output_dir)
    saved_counts = read_integers(counts.sparkSession, output_dir, *counts.columns)
    log.info("triangles: %d", saved_counts.first().triangles)
    return saved_counts


def count_closing_edges(
    spark: SparkSession,
    input_dir: str,
    paths_dir: str,
    output_dir: str,
    max_id: int | None = None,
    on_bad: str = "fail",
) -> DataFrame:
    """Count triangles in two stages: write the open two-hop paths, then match them with their closing edges.

    Each open path is written as ``end,start``, the edge that would close it. Writes and returns a single row
    ``open_paths,closings,triangles``. If the paths aren't needed, ``count_triangles`` is much cheaper.
    """
    files.require_absent(spark, paths_dir, output_dir)
    edges = store(filter_max_id(read_edges(spark, input_dir, on_bad), max_id))
    paths, get_metrics = measured(open_two_hop_paths(edges.frame).select("dst", "src"))
    write_csv(paths, paths_dir)

    candidates = read_integers(spark, paths_dir, "src", "dst")
    if (
        edges.fits_broadcast
        and get_metrics()["rows"] > MANY_PATHS_PER_EDGE * edges.rows
    ):
        # Few paths have a closing edge, so filter out the rest with a broadcast semi join before the shuffle.
        candidates = candidates.join(edges.join_side(), ["src", "dst"], "left_semi")
    pairs = (
        candidates.selectExpr("*", "true AS is_path")
        .union(edges.frame.selectExpr("*", "false"))
        .groupBy("src", "dst")
    )
    counts = pairs.agg(
        F.expr("count_if(is_path) AS paths"), F.expr("count_if(NOT is_path) AS copies")
    )
    totals = counts.selectExpr(
        f"{get_metrics()['rows']}L AS open_paths",
        "coalesce(sum(paths * copies), 0) AS closings",
    )
    return _write_counts(
        totals.selectExpr("*", "closings div 3 AS triangles"), output_dir
    )


def count_closed_paths(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    max_id: int | None = None,
    on_bad: str = "fail",
) -> DataFrame:
    """Count triangles as two-hop paths with an edge from the last vertex back to the first.

    Writes and returns a single row ``closed_paths,triangles``.
    """
    files.require_absent(spark, output_dir)
    edges = store(filter_max_id(read_edges(spark, input_dir, on_bad), max_id)).frame
    walks = count_closed_walks(edges, "closed_paths", strategy="broadcast")
    return _write_counts(
        walks.selectExpr("walks AS closed_paths", "walks div 3 AS triangles"),
        output_dir,
    )
