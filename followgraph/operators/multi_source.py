"""Multi-source breadth-first search (BFS) and metrics derived from its hop distances.

Each search is one bit of a 64-bit word, so hundreds of searches share their rows, joins and shuffles (Then et al.,
2014). An account's state holds bitmasks of the searches that have visited it (``seen``) and of those that first
reached it in the latest hop (``fresh``, the frontier).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followgraph.blocks.graph import block_graph
from followgraph.blocks.sweeps import find_farthest
from followgraph.functions.bits import WORD_BITS, bit_mask
from followgraph.operators.edges import add_reverse_edges, drop_null_edges
from followgraph.plans.propagation import (
    STEPS_PER_CHECKPOINT,
    CachedGraph,
    cached_graph,
    merge_messages,
)
from followgraph.plans.pruning import PrunedGraph
from followgraph.plans.skew import lookup_join
from followgraph.plans.snapshot import Snapshot, store
from followgraph.sources.tables import create_local_df

# Search directions: OUT traverses outgoing edges and IN traverses incoming edges.
OUT, IN = "out", "in"

SOURCES_PER_PASS = 256
LAYERS_PER_FOLD = 16


class Search(NamedTuple):
    """A breadth-first search from an account, in the direction ``OUT`` or ``IN``."""

    source: int
    direction: str


class _MultiSourceSearch:
    """A bounded batch of searches on a graph whose reversed edges are flagged as ``turned``."""

    def __init__(self, graph: CachedGraph, searches: Sequence[Search]) -> None:
        self._graph = graph
        lanes = [
            (*search, lane, lane // WORD_BITS, bit_mask([lane]))
            for lane, search in enumerate(searches)
        ]
        schema = "source bigint, direction string, lane int, word int, bit bigint"
        self._lanes = create_local_df(graph.edges.sparkSession, lanes, schema)
        self._octets = range((len(searches) - 1) // 8 + 1)
        self._words = range((len(searches) - 1) // WORD_BITS + 1)
        in_lanes = [
            lane for lane, search in enumerate(searches) if search.direction == IN
        ]
        self._inward = [
            bit_mask(lane for lane in in_lanes if lane // WORD_BITS == word)
            for word in self._words
        ]
        self._any_fresh = " OR ".join(f"fresh_{word} <> 0" for word in self._words)

    def run(self) -> DataFrame:
        """Return ``(source, direction, id, dist)`` for each search and each account that it reaches."""
        octets = ", ".join(
            f"int(shiftright(fresh_{octet // 8}, {8 * (octet % 8)}) & 255)"
            for octet in self._octets
        )
        frontiers = self._arrivals().selectExpr(
            "id", "dist", f"posexplode(array({octets})) AS (octet, bits)"
        )
        # Key each search by the 128 values of its octet that have its bit set, so the join emits only matching rows.
        octet_lookup = self._lanes.selectExpr(
            "*", "int(lane div 8) AS octet", "explode(sequence(1, 255)) AS bits"
        )
        searches = F.broadcast(octet_lookup.where("getbit(bits, lane % 8) = 1"))
        return (
            frontiers.where("bits > 0")
            .join(searches, ["octet", "bits"])
            .select("source", "direction", "id", "dist")
        )

    def _first_state(self) -> DataFrame:
        mask_columns = [
            F.expr(f"bit_or(if(word = {word}, bit, 0L)) AS {prefix}_{word}")
            for word in self._words
            for prefix in ("seen", "fresh")
        ]
        return self._lanes.groupBy(F.expr("source AS id")).agg(*mask_columns)

    def _next_hop(self, graph: CachedGraph, state: DataFrame) -> DataFrame:
        message_exprs, merge_exprs = {}, {}
        for word, in_mask in zip(self._words, self._inward, strict=True):
            message_exprs[f"offer_{word}"] = (
                f"fresh_{word} & if(turned, {in_mask}L, {~in_mask}L)"
            )
            visited = f"nvl(max(seen_{word}), 0)"
            received = f"nvl(max(offer_{word}), 0)"
            merge_exprs |= {
                f"seen_{word}": f"{received} | {visited}",
                f"fresh_{word}": f"{received} & ~{visited}",
            }
        messages = graph.gather(
            state.where(self._any_fresh),
            where=" OR ".join(f"{mask} <> 0" for mask in message_exprs.values()),
            **{name: f"bit_or({mask})" for name, mask in message_exprs.items()},
        )
        return merge_messages(state, messages, **merge_exprs)

    def _unseen_edges(self, edges: DataFrame, state: Snapshot) -> DataFrame:
        """Return the edges whose destination is unvisited by at least one active search in that direction."""
        visited = state.select("id AS dst", *(f"seen_{word}" for word in self._words))
        unvisited_conditions = (
            f"({state.metrics[f'going_{word}']}L & if(turned, {in_mask}L, {~in_mask}L) & ~nvl(seen_{word}, 0)) <> 0"
            for word, in_mask in zip(self._words, self._inward, strict=True)
        )
        return lookup_join(edges, visited, "dst", how="left").where(
            " OR ".join(unvisited_conditions)
        )

    def _arrivals(self) -> DataFrame:
        """Return the frontier rows of every hop, with the hop count added as ``dist``.

        Each checkpoint (a layer) holds the latest state and the frontiers since the previous checkpoint.
        """
        layers: list[Snapshot] = []
        state, hops = self._first_state(), 0
        with PrunedGraph(
            self._graph, self._unseen_edges, active=self._any_fresh
        ) as pruned:
            while True:
                graph, states = pruned.graph, []
                for _ in range(STEPS_PER_CHECKPOINT):
                    cached_state = graph.hold(state)
                    states.append(
                        cached_state.where(self._any_fresh).selectExpr(
                            "*", f"{hops} AS dist"
                        )
                    )
                    state, hops = self._next_hop(graph, cached_state), hops + 1
                states.append(state.selectExpr("*", f"{hops} AS dist"))
                active_masks = {
                    f"going_{word}": f"bit_or(if(dist = {hops}, fresh_{word}, 0))"
                    for word in self._words
                }
                checkpoint = graph.save(_unite(states), **active_masks)
                layers = [*_compact_layers(layers), checkpoint.where(f"dist < {hops}")]
                if not any(checkpoint.metrics[name] for name in active_masks):
                    return _unite(layer.frame for layer in layers)
                state = pruned.prune(
                    checkpoint.derive(
                        checkpoint.frame.where(f"dist = {hops}").drop("dist")
                    )
                )


def _unite(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _compact_layers(layers: list[Snapshot]) -> list[Snapshot]:
    """Compact ``LAYERS_PER_FOLD`` or more layers into one, to keep the query plan of a deep search small."""
    if len(layers) < LAYERS_PER_FOLD:
        return layers
    compacted = store(_unite(layer.frame for layer in layers))
    for layer in layers:
        layer.discard()
    return [compacted]


def _iter_source_batches(sources: DataFrame) -> Iterator[list[int]]:
    """Yield the distinct ids of ``sources`` in batches of at most ``SOURCES_PER_PASS``."""
    ids = remaining = sources.where("id IS NOT NULL").select("id").distinct()
    while batch := [
        row.id for row in remaining.orderBy("id").limit(SOURCES_PER_PASS).collect()
    ]:
        yield batch
        if len(batch) < SOURCES_PER_PASS:
            return
        remaining = ids.where(F.col("id") > batch[-1])


def multi_source_shortest_paths(
    edges: DataFrame, sources: DataFrame, both_directions: bool = False
) -> DataFrame:
    """Return ``(source, direction, id, dist)`` for each of ``sources (id)`` and each account reachable from it.

    Direction 'out' traverses outgoing edges; ``both_directions`` adds 'in', which traverses incoming edges. Large
    source lists are processed in batches over the same cached edges.
    """
    directions = (OUT, IN) if both_directions else (OUT,)
    search_edges = (
        add_reverse_edges(edges)
        if both_directions
        else drop_null_edges(edges).selectExpr("*", "false AS turned")
    )
    distances = empty_df = create_local_df(
        edges.sparkSession, [], "source bigint, direction string, id bigint, dist int"
    )
    # Read the results of many batches back in a single scan, so the plan doesn't grow with the number of sources.
    result_paths: list[str] = []
    with cached_graph(search_edges) as graph:
        for batch_number, batch in enumerate(_iter_source_batches(sources), 1):
            searches = [
                Search(source, direction)
                for source in batch
                for direction in directions
            ]
            distances = distances.union(_MultiSourceSearch(graph, searches).run())
            if batch_number % LAYERS_PER_FOLD == 0:
                result_paths.append(store(distances).folder)
                distances = empty_df
    return (
        distances.union(edges.sparkSession.read.parquet(*result_paths))
        if result_paths
        else distances
    )


def hop_histogram(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(source, direction, dist, accounts, reached)``: account counts at and within each distance per source."""
    distances = multi_source_shortest_paths(edges, sources, both_directions=True)
    counts = distances.groupBy("source", "direction", "dist").agg(
        F.count("*").alias("accounts")
    )
    cumulative_window = Window.partitionBy("source", "direction").orderBy("dist")
    return counts.withColumn("reached", F.sum("accounts").over(cumulative_window))


def estimate_diameter(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(src, dst, dist)``: two accounts whose exact distance is a lower bound on the diameter.

    Uses double-sweep BFS: search in both directions from ``sources (id)`` and the lowest follower id, then search back
    from the farthest account found, which never reduces the distance. The result is empty if there are no edges.
    """
    spark = edges.sparkSession
    schema = "src bigint, dst bigint, dist int"
    min_src = drop_null_edges(edges).agg(F.min("src")).first()[0]
    if min_src is None:
        return create_local_df(spark, [], schema)
    seeds = sources.select("id").union(
        create_local_df(spark, [(min_src,)], "id bigint")
    )
    with block_graph(drop_null_edges(edges), distinct=True) as graph:
        dist, farthest, forward = max(
            find_farthest(graph, batch, forward=True, backward=True)
            for batch in _iter_source_batches(seeds)
        )
        if dist == 0:
            return create_local_df(spark, [(min_src, min_src, 0)], schema)
        dist, opposite, _ = find_farthest(
            graph, [farthest], forward=not forward, backward=forward
        )
    return create_local_df(
        spark,
        [(opposite, farthest, dist) if forward else (farthest, opposite, dist)],
        schema,
    )
