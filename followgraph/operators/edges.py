"""Transformations of an edge table ``(src, dst)``. All of them drop rows with a null endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.plans import settings
from followgraph.plans.skew import aggregate_high_cardinality

# The sink vertex that the last vertex of every generated chain points to.
CHAIN_SINK_ID = 0
# Maximum number of copies of an edge represented by a single row.
BUNDLE_SIZE = 64


def drop_null_edges(edges: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint, keeping duplicates and self-loops."""
    return edges.where("src IS NOT NULL AND dst IS NOT NULL").selectExpr("src", "dst")


def count_edge_copies(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, copies)``: each distinct edge with its row count."""
    return (
        drop_null_edges(edges).groupBy("src", "dst").agg(F.count("*").alias("copies"))
    )


def bundle_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, copies, bundle)``: each edge's copies split into bundles of at most ``BUNDLE_SIZE``.

    The ``bundle`` offset acts as a salt, so hash partitioning spreads even one heavily duplicated edge across tasks.
    """
    bundles = count_edge_copies(edges).selectExpr("*", "0L AS bundle")
    # Split in two steps to keep the exploded arrays small.
    for size in (BUNDLE_SIZE * 2**20, BUNDLE_SIZE):
        splits = bundles.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {size}L)) AS start"
        )
        bundles = splits.selectExpr(
            "src",
            "dst",
            f"least(copies - start, {size}) AS copies",
            "bundle + start AS bundle",
        )
    return bundles


def simple_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-loops."""
    return edges.where("src <> dst").selectExpr("src", "dst").distinct()


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the undirected simple graph: one row, with ``src < dst``, per pair connected in either direction."""
    return (
        edges.where("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Return the pairs of accounts that follow each other as ``(a, b)``, with ``a < b``."""
    pairs = edges.where("src <> dst").groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    )
    return (
        pairs.agg(F.expr("min(src < dst) <> max(src < dst) AS mutual"))
        .where("mutual")
        .drop("mutual")
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse every edge so that it points from an account to its follower."""
    return drop_null_edges(edges).selectExpr("dst AS src", "src AS dst")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, turned)``: every edge plus a reversed copy flagged as ``turned``."""
    return drop_null_edges(edges).selectExpr(
        "stack(2, src, dst, false, dst, src, true) AS (src, dst, turned)"
    )


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Return ``(id, other, outgoing, incoming)``: edge counts in each direction per account and neighbor.

    A self-loop makes an account its own neighbor and counts as both outgoing and incoming.
    """
    endpoints = drop_null_edges(edges).selectExpr(
        "least(src, dst) AS low", "greatest(src, dst) AS high", "src <= dst AS up"
    )
    pairs = aggregate_high_cardinality(
        endpoints,
        "low",
        "high",
        upward="count_if(up)",
        downward="count_if(NOT up OR low = high)",
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, low, high, upward, downward, false, high, low, downward, upward, true)"
        " AS (id, other, outgoing, incoming, mirrored)"
    )
    return symmetric_pairs.where("id <> other OR NOT mirrored").drop("mirrored")


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return two ``(id)`` rows per edge, one for each endpoint."""
    return drop_null_edges(edges).selectExpr("explode(array(src, dst)) AS id")


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``(id)``."""
    return edge_endpoints(edges).distinct()


def filter_max_id(
    edges: DataFrame, max_id: int | None, inclusive: bool = True
) -> DataFrame:
    """Keep edges with both endpoints within the upper bound ``max_id``. None disables the bound."""
    if max_id is None:
        return drop_null_edges(edges)
    # Two plain comparisons allow predicate pushdown, whereas greatest(src, dst) does not.
    src, dst = F.col("src"), F.col("dst")
    return edges.where(
        (src <= max_id) & (dst <= max_id)
        if inclusive
        else (src < max_id) & (dst < max_id)
    )


def build_chain_graph(spark: SparkSession, k: int) -> DataFrame:
    """Build ``k`` chains of ``k`` vertices, numbered from 1; each chain's last vertex points to ``CHAIN_SINK_ID``.

    The graph's PageRank has a closed form, so it can be used to validate a ranking run of any size.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    ids = spark.range(
        1, k * k + 1, numPartitions=settings.estimate_partitions(spark, k * k)
    )
    return ids.selectExpr(
        "id AS src", f"if(id % {k} = 0, {CHAIN_SINK_ID}, id + 1) AS dst"
    )
