"""A persistent index for querying hop distances between many account pairs without a full traversal per pair.

The accounts that most paths pass through are *landmarks*, and the index stores every account's distances to and from
them (Potamias et al., 2009). The shortest route via a landmark is an upper bound on a pair's distance, and is exact if
a shortest path contains a landmark. Short paths that avoid all landmarks are found by searching the remaining graph,
which has few such paths once its hubs are removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.blocks.landmarks import build_landmark_labels
from followgraph.functions.bits import WORD_BITS
from followgraph.operators.degrees import edge_counts
from followgraph.operators.edges import add_reverse_edges, drop_null_edges
from followgraph.plans import settings
from followgraph.plans.skew import (
    HotKeys,
    aggregate_high_cardinality,
    join_many_to_many,
)
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot
from followgraph.sources import files
from followgraph.sources.sinks import write_table
from followgraph.sources.tables import read_edge_table, create_local_df

NUM_LANDMARKS = 32
_SEARCH_COLUMNS = ("src", "dst", "dist", "turned")

# A label holds one entry per distance, with a bitmask of the landmarks at that distance.
_LANDMARK_DISTANCE_SQL = """array_min(flatten(transform(
    leaving, there -> transform(arriving, back -> if(there.bits & back.bits = 0, NULL, there.dist + back.dist))
)))"""


def _find_short_paths(edges: DataFrame, pairs: Snapshot, max_hops: int) -> DataFrame:
    """Return ``(src, dst, dist)`` for pairs with a path of at most ``max_hops`` edges that improves on their ``dist``.

    Each pair is searched from its cheaper endpoint. The last hop uses a semi join instead of expanding the frontier.
    """
    adjacency = add_reverse_edges(edges).toDF("here", "next", "turned")
    candidates = []
    snapshots = []
    frontier = pairs.frame.where("turned IS NOT NULL").selectExpr(
        *_SEARCH_COLUMNS, "if(turned, dst, src) AS here"
    )
    for length in range(1, max_hops + 1):
        # The closing edge already contains one endpoint of the pair, so only the other needs an extra column.
        edge_exprs = (
            "if(turned, src, here) AS tail",
            "if(turned, here, dst) AS head",
            "if(turned, dst, src) AS start",
        )
        candidates.append(
            frontier.selectExpr(
                *edge_exprs, f"if(turned, -{length}, {length}) AS signed_dist"
            )
        )
        if length < max_hops:
            expanded = join_many_to_many(
                frontier.where(f"dist IS NULL OR dist > {length + 1}"),
                adjacency,
                "here",
                "turned",
            )
            frontier = expanded.where("next NOT IN (src, dst)").selectExpr(
                *_SEARCH_COLUMNS, "next AS here"
            )
        if length + 1 < max_hops:
            snapshots.append(store(frontier.distinct() if length > 1 else frontier))
            frontier = snapshots[-1].frame
    closing_edges = edges.toDF("tail", "head").hint("shuffle_hash")
    matched = reduce(DataFrame.union, candidates).join(
        closing_edges, closing_edges.columns, "left_semi"
    )
    endpoint_exprs = (
        "if(signed_dist < 0, tail, start) AS src",
        "if(signed_dist < 0, start, head) AS dst",
    )
    result = store(
        matched.selectExpr(*endpoint_exprs, "abs(signed_dist) AS dist").distinct()
    )
    for snapshot in snapshots:
        snapshot.discard()
    return result.frame


class DistanceIndex:
    """A graph's landmark index, stored in one directory as the Parquet tables ``accounts`` and ``edges``."""

    def __init__(self, spark: SparkSession, index_dir: str) -> None:
        self._spark = spark
        self._folder = index_dir

    def build(self, edges: DataFrame, landmarks: int = NUM_LANDMARKS) -> DataFrame:
        """Build the index in a new directory and return the accounts table. More landmarks give tighter bounds."""
        if not 0 <= landmarks <= WORD_BITS:
            raise ValueError(
                f"landmarks must be from 0 to {WORD_BITS}, not {landmarks}"
            )
        files.require_absent(self._spark, self._folder)
        graph = store(
            aggregate_high_cardinality(
                edges.where("src <> dst"), "src", "dst", copies="count(1)"
            ).drop("copies")
        )
        ranked = edge_counts(graph.frame).orderBy(
            F.expr("(in_edges + 1D) * (out_edges + 1)").desc(), "id"
        )
        landmark_ids = [row.id for row in ranked.limit(landmarks).collect()]
        non_landmark_edges = graph.frame.where(
            ~F.col("src").isin(landmark_ids) & ~F.col("dst").isin(landmark_ids)
        )
        write_table(non_landmark_edges, f"{self._folder}/edges")
        labels = build_landmark_labels(graph.frame, landmark_ids)
        accounts = write_table(labels.frame, f"{self._folder}/accounts")
        graph.discard()
        labels.discard()
        return accounts

    def distances(self, pairs: DataFrame, exact_hops: int = 3) -> DataFrame:
        """Return ``(src, dst, dist)`` for each distinct non-null pair, independently of the other pairs queried.

        ``dist`` is exact up to ``exact_hops``. Beyond that it is an upper bound, or null if no path through a landmark
        connects the pair.
        """
        if exact_hops < 1:
            raise ValueError(f"exact_hops must be at least 1, not {exact_hops}")
        accounts = self._spark.read.parquet(f"{self._folder}/accounts")
        queries = store(drop_null_edges(pairs).distinct())
        labelled = queries.frame
        for endpoint, columns in (
            ("src", ["leaving", "paths_out"]),
            ("dst", ["arriving", "paths_in"]),
        ):
            labels = accounts.select(F.col("id").alias(endpoint), *columns)
            labelled = HotKeys(queries.frame, endpoint, spread_by=["src", "dst"]).join(
                labelled, labels, "left"
            )
        bound_expr = f"if(src = dst, 0, {_LANDMARK_DISTANCE_SQL}) AS dist"
        # Null if either endpoint has no edge that avoids the landmarks, in which case the search is skipped.
        reverse_expr = "nullif(paths_in, 0) < nullif(paths_out, 0) AS turned"
        estimates = labelled.selectExpr(
            "src",
            "dst",
            bound_expr,
            reverse_expr,
            "least(paths_in, paths_out) AS paths",
        )
        upper_bounds = replace_snapshot(
            queries, estimates, paths="coalesce(sum(if(turned IS NULL, 0, paths)), 0)"
        )
        edges = read_edge_table(self._spark, f"{self._folder}/edges")
        with settings.scoped_shuffle_partitions(
            self._spark, 2 * edges.count() + upper_bounds.metrics["paths"]
        ):
            short_paths = _find_short_paths(edges, upper_bounds, exact_hops)
        candidates = short_paths.union(upper_bounds.frame.select("src", "dst", "dist"))
        return candidates.groupBy("src", "dst").agg(F.min("dist").alias("dist"))


def index_distances(
    spark: SparkSession, edge_table: str, index_dir: str, landmarks: int = NUM_LANDMARKS
) -> DataFrame:
    """Build an index over an edge table for looking up the hop distance between any two accounts."""
    return DistanceIndex(spark, index_dir).build(
        read_edge_table(spark, edge_table), landmarks
    )


def find_pair_distances(
    spark: SparkSession,
    index_dir: str,
    pair_table: str,
    output_dir: str,
    exact_hops: int = 3,
) -> DataFrame:
    """Look up the hop distances of account pairs in an index, and write ``(src, dst, dist)`` as a Parquet table.

    Distances up to ``exact_hops`` are exact, and longer ones are upper bounds.
    """
    files.require_absent(spark, output_dir)
    distances = DistanceIndex(spark, index_dir).distances(
        read_edge_table(spark, pair_table), exact_hops
    )
    return write_table(distances, output_dir)
