"""Single-source betweenness centrality on the follow graph (Brandes, 2001).

A forward breadth-first search counts the shortest paths to each account. A backward pass then accumulates
dependencies level by level from the farthest accounts, crediting predecessors in proportion to their path counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from followgraph.operators.edges import simple_edges
from followgraph.operators.traversal import (
    SEARCH_METRICS,
    init_search_state,
    single_source_starts,
    unfinished_edges,
)
from followgraph.plans import settings
from followgraph.plans.propagation import CachedGraph, cached_graph, merge_messages
from followgraph.plans.pruning import run_until_converged
from followgraph.plans.skew import join_to_endpoints, lookup_join
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot

# The backward pass batches consecutive levels whose edge counts are within this factor of each other.
BAND_SIZE_RATIO = 8


def _count_shortest_paths(graph: CachedGraph, state: DataFrame) -> DataFrame:
    """Advance the search state ``(id, dist, routes, active)`` by one hop."""
    messages = graph.gather(
        state.where("active"), dist="min(dist) + 1", routes="sum(routes)"
    )
    return merge_messages(
        state,
        messages,
        dist="min(dist)",
        routes="min_by(routes, dist)",
        active="count(active) = 0",
    )


def _accumulate_dependencies(backward: CachedGraph, state: DataFrame) -> DataFrame:
    """Propagate dependencies from the level whose ``turn`` has counted down to 0 to its predecessors."""
    messages = backward.gather(
        state.where("turn = 0"), credit="sum((1 + brokered) / routes)"
    )
    return merge_messages(
        state,
        messages,
        dist="max(dist)",
        routes="max(routes)",
        brokered="if(max(turn) = 1, max(routes) * coalesce(max(credit), 0), max(brokered))",
        turn="max(turn) - 1",
        active="max(turn) > 1",
    ).where("dist IS NOT NULL")


def _filter_pending_edges(edges: DataFrame, state: Snapshot) -> DataFrame:
    return lookup_join(
        edges, state.where("turn > 0").select("id AS dst"), "dst", how="left_semi"
    )


def _iter_level_bands(
    edges_per_level: Mapping[int, int], min_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(min, max)`` ranges of similar-sized levels, farthest first, so small levels never scan large ones."""
    max_level, size_bounds = len(edges_per_level), []
    for level in range(max_level, 0, -1):
        size = max(edges_per_level[level], min_size)
        size_bounds = [min([*size_bounds, size]), max([*size_bounds, size])]
        if size_bounds[1] > BAND_SIZE_RATIO * size_bounds[0]:
            yield level, max_level
            max_level, size_bounds = level, [size]
    yield 0, max_level


def route_brokers(edges: DataFrame, source: int = 1) -> DataFrame:
    """Return ``(id, dist, routes, brokered)`` for the source and every account reachable from it.

    ``routes`` is the number of shortest paths to the account, ignoring duplicate edges. ``brokered`` is its dependency
    score: the sum, over all farther accounts, of the fraction of their shortest paths that pass through it.
    """
    distinct_edges = store(simple_edges(edges))
    initial_state = init_search_state(
        single_source_starts(edges.sparkSession, source)
    ).selectExpr("*", "1D AS routes")
    with cached_graph(distinct_edges.frame) as forward:
        path_counts = run_until_converged(
            forward,
            initial_state,
            _count_shortest_paths,
            unfinished_edges,
            **SEARCH_METRICS,
        )
    path_edges = join_to_endpoints(
        distinct_edges.frame, path_counts.select("id", "dist")
    ).where("dst_dist = src_dist + 1")
    reversed_edges = replace_snapshot(
        distinct_edges,
        path_edges.selectExpr("dst AS src", "src AS dst", "dst_dist AS level"),
    )
    edges_per_level = dict(reversed_edges.frame.groupBy("level").count().collect())

    initial_scores = path_counts.frame.selectExpr(
        "id", "dist", "routes", "0D AS brokered"
    )
    results = [initial_scores.where(f"dist = {len(edges_per_level)}")]
    for min_level, max_level in _iter_level_bands(
        edges_per_level, settings.max_rows_per_key(edges.sparkSession)
    ):
        state = initial_scores.where(
            f"dist >= {min_level} AND dist < {max_level}"
        ).union(results[-1].where(f"dist = {max_level}"))
        state = state.selectExpr("*", f"{max_level} - dist AS turn", "true AS active")
        with cached_graph(
            reversed_edges.frame.where(
                f"level > {min_level} AND level <= {max_level}"
            ).drop("level")
        ) as backward:
            scores = run_until_converged(
                backward,
                state.repartition("id"),
                _accumulate_dependencies,
                _filter_pending_edges,
            )
        results.append(
            scores.frame.where(f"dist < {max_level}").select(initial_scores.columns)
        )
    reversed_edges.discard()
    return reduce(DataFrame.union, results)
