"""Message passing for iterative graph algorithms: send values along edges, aggregate them and checkpoint the result.

An algorithm has a *state*, a DataFrame with one row per ``id``, and a *step* function that computes the next state.
The edges are partitioned and cached once, and every state is co-partitioned with them, so a step shuffles only its
aggregated messages. States are cached between steps and periodically checkpointed to shared storage, which limits
recomputation after an executor is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.named import named_columns
from followgraph.plans import scratch, settings
from followgraph.plans.skew import HotKeys
from followgraph.plans.snapshot import Snapshot, checkpoint, release_caches

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_CHECKPOINT = 4

LOOP_OPTIONS = {
    # Adaptive execution would coalesce partitions, breaking the co-partitioning of states and edges.
    "spark.sql.adaptive.enabled": "false",
    # Account ids compress poorly, and compression makes the cache several times slower to populate.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The small first-level aggregation hash map only helps with low-cardinality keys.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Let identical stages in different plans reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}


def _cache_isolated(rows: DataFrame) -> DataFrame:
    """Cache rows with a unique, always-true filter, since identical plans share a cache even across sessions."""
    return rows.where(F.lit(uuid.uuid4().hex).isNotNull()).persist()


class CachedGraph:
    """Cached edges, partitioned once by ``src``, and the iteration state computed over them. See :func:`cached_graph`.

    ``edges`` has the input columns plus ``copies``, the number of input rows each row represents. Edges from hubs
    (accounts with a very high out-degree) are cached separately and salted across all partitions.
    """

    def __init__(self, edges: DataFrame, hubs: HotKeys, num_partitions: int) -> None:
        self.estimated_rows = hubs.estimated_rows
        self._hubs = hubs
        self._cached: list[DataFrame] = []
        self._held: list[DataFrame] = []
        self._saved: Snapshot | None = None
        non_hub_edges = self.cache(
            hubs.other_rows(edges).repartition(num_partitions, "src")
        )
        self.edges = self._ordinary_edges = non_hub_edges.selectExpr(
            "*", "1L AS copies"
        )
        if hubs:
            hub_edge_counts = (
                hubs.hot_rows(edges)
                .groupBy(*edges.columns)
                .agg(F.count("*").alias("copies"))
            )
            self._hub_edges = self.cache(
                hubs.scatter(hub_edge_counts).repartition(
                    num_partitions, *hubs.join_keys
                )
            )
            self.edges = self.edges.union(self._hub_edges.drop("shard"))

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame that is reused across iterations, until the graph is closed."""
        self._cached.append(_cache_isolated(rows))
        return self._cached[-1]

    def follow(self, senders: DataFrame) -> DataFrame:
        """Join ``senders`` to their outgoing edges on ``id = src``, keeping the columns of both."""
        senders = senders.withColumnRenamed("id", "src")
        outgoing = self._ordinary_edges.join(senders.hint("shuffle_hash"), "src")
        if not self._hubs:
            return outgoing
        hub_senders = self._hubs.replicate(senders, hot_only=True).hint("shuffle_hash")
        return outgoing.unionByName(
            self._hub_edges.join(hub_senders, self._hubs.join_keys).drop("shard")
        )

    def gather(
        self, senders: DataFrame, where: str | None = None, **aggregates: str
    ) -> DataFrame:
        """Apply SQL aggregates to the :meth:`follow` rows for each destination, returning ``(id, *aggregates)``.

        Partial aggregation runs before the shuffle, so even the most followed account receives one row per task.
        """
        messages = self.follow(senders).where(where) if where else self.follow(senders)
        return messages.groupBy(F.expr("dst AS id")).agg(*named_columns(**aggregates))

    @staticmethod
    def cut(rows: DataFrame) -> DataFrame:
        """Truncate the logical plan with a lazy checkpoint, keeping later plans small without triggering a job.

        The next :meth:`save` or :meth:`advance` computes the rows. Spark writes only the last checkpoint in a
        lineage, so these rows are never written; if lost, they are recomputed from the last saved checkpoint.
        """
        return rows.checkpoint(eager=False)

    def hold(self, state: DataFrame) -> DataFrame:
        """Cache a reused state until the next save, and truncate its plan with :meth:`cut`."""
        self._held.append(_cache_isolated(state))
        return self.cut(self._held[-1].select("*"))

    def save(self, rows: DataFrame, **metrics: str) -> Snapshot:
        """Checkpoint rows to shared storage, then release the cached states and upstream shuffle data."""
        return checkpoint(rows, self._held, **metrics)

    def advance(self, state: DataFrame, **metrics: str) -> Snapshot:
        """Checkpoint a new state with :meth:`save` and delete the previous state's checkpoint."""
        previous, self._saved = self._saved, self.save(state, **metrics)
        if previous:
            previous.discard()
        return self._saved

    def repeat(
        self, state: DataFrame, step: Step, times: int, **metrics: str
    ) -> Snapshot:
        """Run ``times`` iterations (at least one) from a checkpointed or cached state, and checkpoint the result."""
        for iteration in range(1, times):
            state = (
                self.hold(step(state))
                if iteration % STEPS_PER_CHECKPOINT
                else self.advance(step(state)).frame
            )
        return self.advance(step(state), **metrics)

    def close(self) -> None:
        """Release the caches and their upstream shuffle data. Checkpointed states remain readable."""
        release_caches(self._held)
        release_caches(self._cached, *(df.select("*") for df in self._cached))


@contextmanager
def cached_graph(
    edges: DataFrame, skew_of: DataFrame | None = None, load: int = 1
) -> Iterator[CachedGraph]:
    """Cache edges for the duration of the context, and set the shuffle partition count to match theirs.

    ``skew_of`` is an optional proxy for skew detection, with roughly the same rows as ``edges`` but cheaper to scan.
    ``load`` is the size of each edge's message relative to a single number.
    """
    spark = edges.sparkSession
    scratch.application_folder(spark)
    hubs = HotKeys(edges if skew_of is None else skew_of, "src")
    num_partitions = settings.estimate_partitions(spark, hubs.estimated_rows * load)
    with settings.session_options(
        spark, {**LOOP_OPTIONS, "spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        graph = CachedGraph(edges, hubs, num_partitions)
        try:
            yield graph
        finally:
            graph.close()


def merge_messages(
    state: DataFrame, messages: DataFrame, **aggregates: str
) -> DataFrame:
    """Merge ``state`` and ``messages`` by id into ``(id, *aggregates)``. An id may be missing from either input.

    Columns missing from one input are filled with nulls. This is a full outer join, implemented as a union to
    preserve partitioning and because a join's size estimate would be squared on every iteration.
    """
    return (
        state.unionByName(messages, allowMissingColumns=True)
        .groupBy("id")
        .agg(*named_columns(**aggregates))
    )


def merge_min_values(state: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge ``messages`` into ``state``, keeping each account's minimum for every message column except ``id``.

    In the input and output states, ``active`` marks accounts with a value that was just decreased or initialized.
    """
    min_exprs = {name: f"min({name})" for name in messages.columns if name != "id"}
    changed_exprs = (
        f"min({name}) IS DISTINCT FROM min(nvl2(active, {name}, NULL))"
        for name in min_exprs
    )
    return merge_messages(
        state, messages, **min_exprs, active=" OR ".join(changed_exprs)
    )
