"""PageRank jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs.progress import mark_finished, progress_table
from followgraph.operators.edges import (
    CHAIN_SINK_ID,
    build_chain_graph,
    drop_null_edges,
)
from followgraph.operators.pagerank import (
    RANK_METRICS,
    STATE_SCHEMA,
    initial_ranks,
    next_ranks,
    pagerank,
    top_ranked,
)
from followgraph.operators.top import top_k
from followgraph.plans.propagation import cached_graph
from followgraph.plans.snapshot import Snapshot, measured, store
from followgraph.sources import files
from followgraph.sources.sinks import write_records, write_table
from followgraph.sources.tables import read_edge_table, read_rank_table

log = logging.getLogger(__name__)


def _write_ranks(top_ranks: DataFrame, output_dir: str, style: str) -> DataFrame:
    """Write a top-k table's ``(id, pr)`` records to a single file, highest rank first."""
    materialized = store(top_ranks).frame
    write_records(
        materialized.coalesce(1).sortWithinPartitions("place").select("id", "pr"),
        output_dir,
        style,
    )
    return materialized


def rank_chains(
    spark: SparkSession, output_dir: str, k: int, style: str = "tuple"
) -> DataFrame:
    """Run ten PageRank iterations on a synthetic graph of k chains of k vertices, and write the top 100 ranks.

    Returns ``(id, pr, place)``. The total rank after each iteration is logged.
    """
    files.require_absent(spark, output_dir)
    ranks = pagerank(build_chain_graph(spark, k), dummy=CHAIN_SINK_ID)
    return _write_ranks(top_k(ranks), output_dir, style)


def export_top_ranked(
    edges: DataFrame, output_dir: str, k: int = 100, style: str = "tuple"
) -> DataFrame:
    """Write the top ``k`` ranks of a follower graph. Returns ``(id, place, pr, followers)``."""
    files.require_absent(edges.sparkSession, output_dir)
    return _write_ranks(top_ranked(edges, k), output_dir, style)


def continue_pagerank(
    spark: SparkSession,
    edge_table: str,
    rank_table: str,
    output_dir: str,
    iterations: int = 10,
) -> DataFrame:
    """Warm-start PageRank from stored ranks, for example after the graph has changed, checkpointing every iteration.

    The stored ranks are normalized to sum to 1 over the graph's accounts. Rerunning an interrupted job resumes from
    the last checkpoint. The output table ``(id, start_pr, pr)`` can be used as the next run's ``rank_table``.
    """
    progress = progress_table(
        spark, output_dir, [edge_table, rank_table], [], STATE_SCHEMA
    )
    last_completed = min(progress.latest_version(), iterations)
    with cached_graph(drop_null_edges(read_edge_table(spark, edge_table))) as graph:
        initial_state = initial_ranks(graph, read_rank_table(spark, rank_table))
        state = (
            graph.advance(progress.read(last_completed), **RANK_METRICS)
            if last_completed > 0
            else initial_state
        )
        for iteration in range(max(last_completed, 0) + 1, iterations + 1):
            ranks, get_metrics = measured(
                next_ranks(graph, initial_state, state), **RANK_METRICS
            )
            state = Snapshot(
                progress.replace(iteration, ranks).repartition("id"), get_metrics()
            )
            log.info(
                "iteration %d: total rank %.12f", iteration, state.metrics["total"]
            )
        ranks = initial_state.frame.selectExpr("id", "pr AS start_pr").join(
            state.frame.select("id", "pr"), "id"
        )
        saved_ranks = write_table(ranks, output_dir, replace=True)
    mark_finished(progress)
    return saved_ranks
