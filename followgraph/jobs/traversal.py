"""Shortest-path (BFS) jobs that read and write text files."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.functions.named import named_columns
from followgraph.jobs.edge_files import export_adjacency_lists, export_sampled_sources
from followgraph.jobs.progress import mark_finished, progress_table
from followgraph.operators.adjacency import (
    build_adjacency_lists,
    explode_adjacency_lists,
)
from followgraph.operators.multi_source import multi_source_shortest_paths
from followgraph.operators.traversal import (
    SEARCH_METRICS,
    distances,
    next_hop,
    shortest_paths,
    single_source_starts,
    unfinished_edges,
    add_unreached_accounts,
)
from followgraph.plans import settings
from followgraph.plans.propagation import STEPS_PER_CHECKPOINT, cached_graph
from followgraph.plans.pruning import FRONTIER_METRICS, PrunedGraph
from followgraph.plans.skew import HotKeys
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot
from followgraph.sources import files
from followgraph.sources.sinks import write_csv, write_records
from followgraph.sources.text import (
    UNVISITED,
    UNVISITED_DIST,
    VISITED,
    read_edges,
    read_integers,
    read_states,
)
from followgraph.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Sentinel dist written to distance files for accounts that are unreachable from the source.
UNREACHABLE_DIST = 100000


def find_shortest_paths(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    source: int = 1,
    on_bad: str = "fail",
) -> DataFrame:
    """Write each account's hop distance from ``source`` as an ``(id,dist)`` line.

    Returns ``(id, dist)``, read back from the output.
    """
    files.require_absent(spark, output_dir)
    edges = store(read_edges(spark, input_dir, on_bad)).frame
    write_records(shortest_paths(edges, source, UNREACHABLE_DIST), output_dir, "tuple")
    return read_integers(spark, output_dir, "id", "dist", style="tuple").selectExpr(
        "id", "int(dist) AS dist"
    )


def _final_state(accounts: DataFrame) -> DataFrame:
    """Set the final ``status`` and ``dist`` of each account, treating a null ``dist`` as unvisited."""
    status = F.when(F.col("dist").isNull(), UNVISITED).otherwise(VISITED)
    other_columns = (name for name in accounts.columns if name not in ("id", "dist"))
    return accounts.select("id", status.alias("status"), "dist", *other_columns).fillna(
        {"dist": UNVISITED_DIST}
    )


def _join_adjacency_lists(accounts: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Full outer join ``accounts (id, dist)`` with the adjacency lists, returning ``(id, dist, neighbors)``."""
    return (
        accounts.join(adjacency, "id", "full")
        .select("id", "dist", "neighbors")
        .fillna({"neighbors": ""})
    )


def _write_state(state: DataFrame, output_dir: str, replace: bool) -> None:
    """Write the traversal state ``(id, status, dist, neighbors)`` as CSV lines."""
    lines = state.select(
        "id",
        "status",
        "dist",
        F.array_remove(F.array("neighbors"), "").alias("neighbors"),
    )
    write_csv(lines, output_dir, replace)


def _save_hop(progress: VersionedTable, hop: int, state: Snapshot) -> None:
    frontier_size = state.metrics["frontier"]
    progress.append(
        hop,
        state.frame.where("active").repartition(
            settings.estimate_partitions(progress.spark, frontier_size)
        ),
    )
    log.info("hop %d: %d accounts reached", hop, frontier_size)


def _discard_layers(layers: list[Snapshot]) -> None:
    while layers:
        layers.pop().discard()


def _search_with_checkpoints(
    edges: DataFrame, start: DataFrame, progress: VersionedTable
) -> None:
    """Run a breadth-first search to completion, resuming from the last saved hop.

    Version n of ``progress`` appends the accounts reached at hop n. It is written in the background while the next hop
    is computed. The state is the union of a full checkpoint, taken every few hops, and a checkpoint of each later frontier.
    """
    hop = max(progress.latest_version(), 0)
    pending_write = None
    metrics = FRONTIER_METRICS | SEARCH_METRICS
    with cached_graph(edges) as graph, PrunedGraph(
        graph, unfinished_edges
    ) as pruned, ThreadPoolExecutor(1) as writer:
        reached = start.union(progress.read()).selectExpr(
            "*", f"dist = {hop} AS active"
        )
        layers = [checkpoint := graph.save(reached.repartition("id"), **metrics)]
        state = checkpoint.frame
        while checkpoint.metrics["frontier"]:
            if hop and hop % STEPS_PER_CHECKPOINT == 0:
                state = pruned.prune(checkpoint)
            hop, next_state = hop + 1, next_hop(pruned.graph, state)
            frontier_only = hop % STEPS_PER_CHECKPOINT > 0
            checkpoint = pruned.graph.save(
                next_state.where("active") if frontier_only else next_state, **metrics
            )
            if pending_write:
                pending_write.result()
            if frontier_only:
                state = state.withColumn("active", F.lit(False)).unionByName(
                    checkpoint.frame
                )
            else:
                state = checkpoint.frame
                _discard_layers(layers)
            layers.append(checkpoint)
            pending_write = (
                writer.submit(_save_hop, progress, hop, checkpoint)
                if checkpoint.metrics["frontier"]
                else None
            )
        _discard_layers(layers)


def traverse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    source: int = 2,
    on_bad: str = "fail",
) -> DataFrame:
    """Run a BFS from ``source``, checkpointing every hop, and write ``id,status,dist,n1,n2,...`` lines.

    Rerunning an interrupted job on the same input resumes from the last saved hop. Existing output is overwritten.
    An account with a very high out-degree is split across several lines. Returns ``(id, status, dist, neighbors)``.
    """
    progress = progress_table(
        spark, output_dir, [input_dir], [source], "id bigint, dist int"
    )
    edges = store(read_edges(spark, input_dir, on_bad)).frame
    start = single_source_starts(spark, source)
    _search_with_checkpoints(edges, start, progress)
    reached = start.union(progress.read())
    state = store(
        _final_state(
            _join_adjacency_lists(
                reached, build_adjacency_lists(edges, split_long=True)
            )
        )
    ).frame
    _write_state(state, output_dir, replace=True)
    mark_finished(progress)
    # The result is lazy, so split adjacency lists are only rebuilt in full if the caller runs an action on it.
    return (
        _final_state(_join_adjacency_lists(reached, build_adjacency_lists(edges)))
        if HotKeys(edges, "src")
        else state
    )


def resume_traversal(
    spark: SparkSession, state_dir: str, output_dir: str, on_bad: str = "fail"
) -> DataFrame:
    """Resume a traversal from its saved ``id,status,dist,n1,n2,...`` lines and run it to completion.

    Every active or visited line seeds the search at its saved dist. An account with a very high out-degree is split
    across several lines, all of which are used when the state is read back. Returns ``(id, status, dist)``.
    """
    files.require_absent(spark, output_dir)
    state = store(read_states(spark, state_dir, on_bad)).frame
    edges = state.selectExpr("id AS src", "explode(neighbors) AS dst")
    reached = distances(edges, state.where(F.col("status") != UNVISITED))
    accounts = store(
        add_unreached_accounts(reached, state.select("id").union(edges.select("dst")))
    ).frame
    adjacency = build_adjacency_lists(edges, include_sinks=False, split_long=True)
    _write_state(
        _final_state(_join_adjacency_lists(accounts, adjacency)),
        output_dir,
        replace=False,
    )
    return _final_state(accounts)


def traverse_from_sample(
    spark: SparkSession,
    input_dir: str,
    sources_dir: str,
    lists_dir: str,
    output_dir: str,
    rate: float = 0.3,
    size: int = 20,
    seed: int = 42,
    on_bad: str = "fail",
) -> DataFrame:
    """Sample sources from edge files, export adjacency lists, and use them to write ``source,id,dist`` lines.

    Existing output is overwritten. Returns ``(source, picks, degree, reached, max_dist, total_dist)``: how many times
    each source was sampled, its out-degree, and the count, maximum and sum of its distances.
    """
    edges = store(read_edges(spark, input_dir, on_bad))
    sources = export_sampled_sources(edges.frame, sources_dir, rate, size, seed)
    adjacency = export_adjacency_lists(edges.frame, lists_dir)
    edges = replace_snapshot(edges, explode_adjacency_lists(adjacency))
    write_csv(
        multi_source_shortest_paths(edges.frame, sources).select(
            "source", "id", "dist"
        ),
        output_dir,
        replace=True,
    )

    aggregates = named_columns(
        reached="count(1)", max_dist="int(max(dist))", total_dist="sum(dist)"
    )
    dist_stats = (
        read_integers(spark, output_dir, "source", "id", "dist")
        .groupBy("source")
        .agg(*aggregates)
    )
    sample_counts = store(sources.groupBy("id").agg(F.expr("int(count(1)) AS picks")))
    return (
        adjacency.join(sample_counts.join_side(), "id")
        .selectExpr("id AS source", "picks", "degree")
        .join(dist_stats, "source")
    )
