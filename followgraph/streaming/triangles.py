"""Incrementally detect the triangles that incoming follows close in a stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators.edges import simple_edges
from followgraph.operators.events import is_follow
from followgraph.operators.triangles import canonicalize_cycles
from followgraph.plans.buckets import hash_bucket, filter_bucketed_by_keys
from followgraph.plans.skew import join_many_to_many, lookup_join
from followgraph.plans.snapshot import Snapshot, store
from followgraph.sources.versioned import Merge, VersionedTable
from followgraph.streaming.base import StreamJob

# Each account has two adjacency lists: its followees (outward) and its followers.
ADJACENCY_KEYS = ("id", "outward")
EDGE_KEYS = ("src", "dst")


def _earliest_by(time_col: str, *keys: str) -> Merge:
    return lambda rows: rows.groupBy(*keys).agg(F.min(time_col).alias(time_col))


def _sum_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ADJACENCY_KEYS).agg(F.sum("size").alias("size"))


_merge_earliest_follows = _earliest_by("since", "src", "dst")
_merge_earliest_neighbors = _earliest_by("since", *ADJACENCY_KEYS, "other")
_merge_earliest_triangles = _earliest_by("closed_at", "a", "b", "c")


class NewTriangleStream(StreamJob):
    """Find directed triangles with at least one edge not in ``base_edges``, as ``(a, b, c, closed_at)``.

    A new edge takes the timestamp of its earliest follow, and a triangle that of its latest new edge. Late events can
    only move these timestamps earlier, so the table keeps the minimum for each triangle.

    The first batch stores the deduplicated base edges, bucketed by edge and by each endpoint. For each new edge
    ``a -> b``, the job then reads the shorter of two adjacency lists, the followees of ``b`` or the followers of ``a``,
    and looks up the closing edge for each neighbor in it.
    """

    def __init__(self, spark: SparkSession, folder: str, base_edges: DataFrame) -> None:
        super().__init__(spark, folder)
        self._old_edges = base_edges
        # In the next three tables, version 0 holds the base edges (null ``since``) and batch n writes version n + 1.
        schema = "src bigint, dst bigint, since timestamp"
        self._pairs = VersionedTable(
            spark,
            f"{folder}/pairs",
            schema,
            _merge_earliest_follows,
            bucket=hash_bucket(*EDGE_KEYS),
        )
        schema = "id bigint, outward boolean, other bigint, since timestamp"
        self._lists = VersionedTable(
            spark,
            f"{folder}/lists",
            schema,
            _merge_earliest_neighbors,
            bucket=hash_bucket(*ADJACENCY_KEYS),
        )
        schema = "id bigint, outward boolean, size bigint"
        self._sizes = VersionedTable(
            spark,
            f"{folder}/sizes",
            schema,
            _sum_sizes,
            bucket=hash_bucket(*ADJACENCY_KEYS),
        )
        self._triangles = self.table(
            "triangles",
            "a bigint, b bigint, c bigint, closed_at timestamp",
            _merge_earliest_triangles,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_follow()).selectExpr("src", "dst", "event_time AS since")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._pairs.latest_version() < 0:
            self._add_edges(
                0,
                store(
                    simple_edges(self._old_edges).selectExpr(
                        "*", "timestamp(NULL) AS since"
                    )
                ).frame,
            )
        new_edges = self._new_or_earlier(
            store(_merge_earliest_follows(batch_df)), batch_id
        )
        self._add_edges(batch_id + 1, new_edges.frame)

        paths = self._paths_around(new_edges, batch_id + 1)
        closing_edges = store(
            _merge_earliest_follows(
                filter_bucketed_by_keys(
                    self._pairs.read_unmerged(batch_id + 1), paths, *EDGE_KEYS
                )
            )
        )
        cycles = lookup_join(paths.frame, closing_edges, "src", "dst").withColumn(
            "closed_at", F.greatest("latest", "since")
        )
        self._triangles.append(
            batch_id, _merge_earliest_triangles(canonicalize_cycles(cycles))
        )

    def read(self) -> DataFrame:
        return self._triangles.read()

    def _add_edges(self, version: int, edges: DataFrame) -> None:
        neighbors = edges.selectExpr(
            "stack(2, src, true, dst, dst, false, src) AS (id, outward, other)", "since"
        )
        self._lists.append(version, neighbors)
        self._sizes.append(version, _sum_sizes(neighbors.selectExpr("*", "1L AS size")))
        self._pairs.append(version, edges)

    def _new_or_earlier(self, incoming: Snapshot, version: int) -> Snapshot:
        """Return incoming edges that are new or predate their stored timestamp, excluding base edges."""
        existing = _merge_earliest_follows(
            filter_bucketed_by_keys(
                self._pairs.read_unmerged(version), incoming, *EDGE_KEYS
            )
        )
        joined = incoming.frame.join(
            existing.selectExpr("src", "dst", "struct(since) AS was"),
            ["src", "dst"],
            "left",
        )
        return store(joined.where("was IS NULL OR since < was.since").drop("was"))

    def _paths_around(self, new_edges: Snapshot, version: int) -> Snapshot:
        """Return two-hop paths that include a new edge, as ``(a, b, c, latest, src, dst)``.

        ``(src, dst)`` is the third edge needed to close the triangle.
        """
        endpoints = new_edges.frame.selectExpr(
            "src AS a",
            "dst AS b",
            "since AS ab",
            "stack(2, dst, true, src, false) AS (id, outward)",
        )
        candidates = store(endpoints)
        degrees = store(
            _sum_sizes(
                filter_bucketed_by_keys(
                    self._sizes.read_unmerged(version), candidates, *ADJACENCY_KEYS
                )
            )
        )
        with_degrees = lookup_join(candidates.frame, degrees, *ADJACENCY_KEYS)
        shorter_lists = with_degrees.groupBy("a", "b", "ab").agg(
            F.expr("min((size, id, outward)) AS list"), F.count("*").alias("n")
        )
        lookups = store(
            shorter_lists.where("n = 2").select(
                "a", "b", "ab", "list.id", "list.outward"
            )
        )
        neighbors = store(
            _merge_earliest_neighbors(
                filter_bucketed_by_keys(
                    self._lists.read_unmerged(version), lookups, *ADJACENCY_KEYS
                )
            )
        )
        paths = join_many_to_many(
            lookups.frame, neighbors.frame, *ADJACENCY_KEYS
        ).selectExpr(
            "a",
            "b",
            "other AS c",
            "greatest(ab, since) AS latest",
            "if(outward, other, b) AS src",
            "if(outward, a, other) AS dst",
        )
        return store(paths)
