"""Run iterative algorithms until no account is active, pruning edges that are no longer needed.

Each step scans all cached edges, regardless of frontier size. Searches cover the core of a follower graph in a few
hops, then spend many iterations on long, sparse chains. A sample is therefore used to estimate how many edges can
still propagate updates. If at most half can, iteration continues on those edges only, and the state of all other
accounts is stored separately.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.plans import settings
from followgraph.plans.propagation import (
    STEPS_PER_CHECKPOINT,
    CachedGraph,
    cached_graph,
)
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot

# Takes edges and a checkpointed state, and returns the edges that can still propagate updates.
EdgeFilter = Callable[[DataFrame, Snapshot], DataFrame]

FRONTIER_METRICS = {"frontier": "count_if(active)"}
SAMPLED_EDGES = 1000
# A pruning check costs a few small jobs, so wait until steps have scanned this multiple of ``max_rows_per_key`` edges.
SCANS_PER_LOOK = 100


class PrunedGraph(ExitStack):
    """Context manager for the subgraph that an algorithm still needs. The original cached graph is not modified."""

    def __init__(
        self, full_graph: CachedGraph, edge_filter: EdgeFilter, active: str = "active"
    ) -> None:
        super().__init__()
        self.graph = full_graph
        self.set_aside: list[DataFrame] = []
        self._live = edge_filter
        self._active = active
        self._scanned = 0
        self._copy = self.enter_context(ExitStack())

    def _would_halve(self, state: Snapshot) -> bool:
        edges = self.graph.edges
        num_edges = self.graph.estimated_rows
        self._scanned += STEPS_PER_CHECKPOINT * num_edges
        if self._scanned <= SCANS_PER_LOOK * settings.max_rows_per_key(
            edges.sparkSession
        ):
            return False
        self._scanned, fraction = 0, min(1.0, SAMPLED_EDGES / num_edges)
        return (
            2 * self._live(edges.sample(fraction, seed=0), state).count()
            <= fraction * num_edges
        )

    def prune(self, state: Snapshot) -> DataFrame:
        """Prune :attr:`graph` if worthwhile and return the state to continue with. Call this at each checkpoint."""
        if not self._would_halve(state):
            return state.frame
        edges = store(
            self._live(self.graph.edges, state).select(
                self.graph.edges.drop("copies").columns
            )
        )
        endpoints = edges.frame.selectExpr(
            "explode(array(src, dst)) AS id", "true AS open"
        ).distinct()
        is_open = F.expr(f"open IS NOT NULL OR ({self._active})")
        flagged_state = store(
            state.frame.join(endpoints, "id", "left").withColumn("open", is_open)
        )
        self.callback(flagged_state.discard)
        self.set_aside.append(flagged_state.frame.where("NOT open").drop("open"))

        self._copy.close()
        self._copy.callback(edges.discard)
        self.graph = self._copy.enter_context(cached_graph(edges.frame))
        return self.graph.hold(
            flagged_state.frame.where("open").drop("open").repartition("id")
        )


def run_until_converged(
    full_graph: CachedGraph,
    initial_state: DataFrame,
    step: Callable[[CachedGraph, DataFrame], DataFrame],
    edge_filter: EdgeFilter,
    **metrics: str,
) -> Snapshot:
    """Iterate until no account is ``active``. ``step`` must be a no-op on a converged state and must ignore ``copies``.

    ``metrics`` are computed on the states passed to ``edge_filter``.
    """
    with PrunedGraph(full_graph, edge_filter) as pruned:
        state = full_graph.hold(initial_state)
        while True:
            graph = pruned.graph
            snapshot = graph.repeat(
                state,
                partial(step, graph),
                STEPS_PER_CHECKPOINT,
                **FRONTIER_METRICS,
                **metrics,
            )
            if not snapshot.metrics["frontier"]:
                break
            state = pruned.prune(snapshot)
            if pruned.graph is not graph:
                snapshot.discard()
        if not pruned.set_aside:
            return snapshot
        return replace_snapshot(
            snapshot, reduce(DataFrame.unionByName, pruned.set_aside, snapshot.frame)
        )
