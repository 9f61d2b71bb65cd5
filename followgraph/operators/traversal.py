"""Breadth-first search (BFS) and unweighted shortest paths over the follow graph.

In each iteration, only accounts whose distance just decreased send messages along their edges. The search ends when
this frontier is empty, so there is no depth limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators.edges import drop_null_edges, edge_endpoints, simple_edges
from followgraph.plans.propagation import (
    CachedGraph,
    cached_graph,
    merge_min_values,
    merge_messages,
)
from followgraph.plans.pruning import run_until_converged
from followgraph.plans.skew import (
    join_to_endpoints,
    join_many_to_many,
    apply_bloom_filter,
    lookup_join,
)
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot
from followgraph.sources.tables import create_local_df
from followgraph.sources.text import ACTIVE, MAX_DIST, UNVISITED, VISITED

SEARCH_METRICS = {"nearest": "min(if(active, dist, NULL))"}


def single_source_starts(spark: SparkSession, source: int) -> DataFrame:
    """Return the initial ``(id, dist)`` row for a single-source search."""
    return create_local_df(spark, [(source, 0)], "id bigint, dist int")


def next_hop(graph: CachedGraph, state: DataFrame) -> DataFrame:
    """Advance the search state ``(id, dist, active)`` by one hop. Distances are capped at ``MAX_DIST``."""
    return merge_min_values(
        state,
        graph.gather(
            state.where("active"), dist=f"least(min(dist), {MAX_DIST - 1}) + 1"
        ),
    )


def init_search_state(sources: DataFrame) -> DataFrame:
    """Build the initial state ``(id, dist, active)`` from ``sources (id, dist)``, keeping the minimum dist per id."""
    return sources.groupBy("id").agg(
        F.min("dist").alias("dist"), F.lit(True).alias("active")
    )


def unfinished_edges(edges: DataFrame, state: Snapshot) -> DataFrame:
    """Drop edges with an endpoint that has already propagated its final distance. Requires ``SEARCH_METRICS``."""
    settled = state.where(f"NOT active AND dist <= {state.metrics['nearest']}")
    return join_to_endpoints(
        edges, settled.select("id"), "left_anti", may_drop_repeats=True
    )


def distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, dist)`` for each account reachable from ``sources (id, dist)``, minimizing initial dist + hops."""
    with cached_graph(drop_null_edges(edges)) as graph:
        reached = run_until_converged(
            graph,
            init_search_state(sources),
            next_hop,
            unfinished_edges,
            **SEARCH_METRICS,
        )
    return reached.frame.select("id", "dist")


def _outgoing_edges(edges: DataFrame, reached: Snapshot) -> DataFrame:
    """Join each row of ``reached (source, id, dist)`` to its distinct outgoing edges, keeping source and dist."""
    origins = reached.select("source", "id AS src", "dist")
    if origins.fits_broadcast:
        return (
            edges.where("src <> dst")
            .select("src", "dst")
            .join(origins.join_side(), "src")
            .distinct()
        )
    return join_many_to_many(origins.frame, store(simple_edges(edges)).frame, "src")


def neighborhoods(edges: DataFrame, sources: DataFrame, hops: int) -> Snapshot:
    """Return ``(source, id, dist)`` for the accounts within ``hops`` hops of each account in ``sources (id)``.

    Caching the graph is not worthwhile for a shallow search: while the frontier fits in a broadcast, the edges are
    only scanned.
    """
    reached = store(
        sources.where("id IS NOT NULL")
        .selectExpr("id AS source", "id", "0 AS dist")
        .distinct()
    )
    for hop in range(hops):
        neighbors = _outgoing_edges(edges, reached.where(f"dist = {hop}")).selectExpr(
            "source", "dst", "dist + 1"
        )
        reached = replace_snapshot(
            reached,
            reached.frame.union(neighbors)
            .groupBy("source", "id")
            .agg(F.min("dist").alias("dist")),
        )
    return reached


def add_unreached_accounts(reached: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a row with a null ``dist`` for each unreached id in ``accounts (id)``, which may contain duplicates."""
    return (
        reached.union(accounts.selectExpr("id", "NULL"))
        .groupBy("id")
        .agg(F.min("dist").alias("dist"))
    )


def shortest_paths(
    edges: DataFrame, source: int = 1, unreachable: int | None = None
) -> DataFrame:
    """Return ``(id, dist)`` for the source and every account, using ``unreachable`` where no path exists."""
    all_distances = add_unreached_accounts(
        distances(edges, single_source_starts(edges.sparkSession, source)),
        edge_endpoints(edges),
    )
    return (
        all_distances
        if unreachable is None
        else all_distances.fillna({"dist": unreachable})
    )


def bfs_state(edges: DataFrame, hops: int, source: int = 2) -> DataFrame:
    """Return ``(id, status, dist)`` after ``hops`` hops: active at that distance, visited if closer, else unvisited."""
    reached = neighborhoods(
        edges, single_source_starts(edges.sparkSession, source), hops
    ).frame.select("id", "dist")
    status = (
        F.when(F.col("dist") == hops, ACTIVE)
        .when(F.col("dist") < hops, VISITED)
        .otherwise(UNVISITED)
    )
    return add_unreached_accounts(reached, edge_endpoints(edges)).select(
        "id", status.alias("status"), "dist"
    )


def _expand_bfs_tree(graph: CachedGraph, tree: DataFrame) -> DataFrame:
    """Expand the single-source BFS tree ``(id, dist, parent, active)`` by one hop."""
    messages = graph.gather(
        tree.where("active"), dist="min(dist) + 1", parent="min(src)"
    )
    return merge_messages(
        tree,
        messages,
        dist="min(dist)",
        parent="min_by(parent, dist)",
        active="count(active) = 0",
    )


def shortest_path_routes(edges: DataFrame, source: int = 1) -> DataFrame:
    """Return ``(id, dist, parent, route)`` with one shortest path to each account reachable from the source.

    ``parent`` is the lowest-id predecessor on a shortest path, and ``route`` is the comma-separated path. Routes are
    built by pointer doubling: each iteration prefixes a partial route with the route of its ``anchor``, the account
    just before it. Completed routes are not rewritten, and only the routes of anchors are looked up.
    """
    root = init_search_state(
        single_source_starts(edges.sparkSession, source)
    ).selectExpr("*", "bigint(NULL) AS parent")
    with cached_graph(drop_null_edges(edges)) as graph:
        tree = run_until_converged(
            graph, root, _expand_bfs_tree, unfinished_edges, **SEARCH_METRICS
        )
    initial_routes = tree.frame.selectExpr(
        "id", "dist", "parent", "string(id) AS route", "parent AS anchor"
    )
    routes = replace_snapshot(tree, initial_routes, unfinished="count(anchor)")
    completed = routes.frame.where("anchor IS NULL")
    while routes.metrics["unfinished"]:
        pending = routes.where("anchor IS NOT NULL")
        all_routes = completed.union(pending.frame)
        prefixes = all_routes.selectExpr(
            "id AS anchor", "route AS route_before", "anchor AS anchor_before"
        )
        prefix_lookup = store(apply_bloom_filter(prefixes, pending, "anchor"))
        extended = lookup_join(pending.frame, prefix_lookup, "anchor").selectExpr(
            "id",
            "dist",
            "parent",
            "concat_ws(',', route_before, route) AS route",
            "anchor_before AS anchor",
        )
        routes = replace_snapshot(prefix_lookup, extended, unfinished="count(anchor)")
        completed = completed.union(routes.frame.where("anchor IS NULL"))
    return completed.drop("anchor")


def ego_networks(edges: DataFrame, sources: DataFrame, hops: int = 2) -> DataFrame:
    """Return the distinct edges ``(source, src, dst, src_dist, dst_dist)`` within ``hops`` hops of each source."""
    reached = neighborhoods(edges, sources, hops)
    outgoing = _outgoing_edges(edges, reached).withColumnRenamed("dist", "src_dist")
    induced_edges = lookup_join(
        outgoing,
        reached.select("source", "id AS dst", "dist AS dst_dist"),
        "source",
        "dst",
    )
    return induced_edges.select("source", "src", "dst", "src_dist", "dst_dist")


def refresh_distances(
    edges: DataFrame, previous: DataFrame, changes: DataFrame
) -> DataFrame:
    """Incrementally update ``previous (id, dist)`` after ``changes (src, dst, present)`` were applied to ``edges``.

    A change affects distances only if it adds a shorter path or removes an edge on a shortest path. Distances up to
    that of the nearest such change remain valid, and the search resumes from there.
    """
    changes_with_dist = join_to_endpoints(
        changes.select("src", "dst", "present"), store(previous), "left"
    )
    affects_distances = "if(present, dst_dist IS NULL OR dst_dist > src_dist + 1, dst_dist = src_dist + 1)"
    max_valid_dist = (
        changes_with_dist.where(affects_distances).agg(F.min("src_dist")).first()[0]
    )
    return (
        previous
        if max_valid_dist is None
        else distances(edges, previous.where(F.col("dist") <= max_valid_dist))
    )
