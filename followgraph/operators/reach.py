"""Approximate k-hop neighborhood sizes, for graphs where the exact neighborhoods are too large to materialize."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.blocks.graph import Block, BlockGraph, block_graph
from followgraph.blocks.hop_counts import weighted_reach
from followgraph.blocks.reach_sketches import estimate_reach
from followgraph.functions.bits import WORD_BITS
from followgraph.functions.draws import uniform_draw
from followgraph.operators.edges import edge_endpoints
from followgraph.plans.scratch import scratch_scope
from followgraph.sources.tables import create_local_df

MIN_SAMPLES_PER_STRATUM = 16
# Number of sketch registers equivalent in size to a narrow row: packed in edge messages, unpacked in account state.
MESSAGE_REGISTERS_PER_ROW = 256
STATE_REGISTERS_PER_ROW = 48


def _sketch_load(edges: DataFrame, precision: int) -> int:
    """Return the load factor at which a block can hold a full sketch for each of its edges and accounts."""
    num_endpoints, num_accounts = (
        edge_endpoints(edges).agg(F.count("*"), F.approx_count_distinct("id")).first()
    )
    accounts_per_edge = 2 * num_accounts / max(num_endpoints, 1)
    return math.ceil(
        2**precision
        * max(
            1 / MESSAGE_REGISTERS_PER_ROW, accounts_per_edge / STATE_REGISTERS_PER_ROW
        )
    )


def approximate_reach(
    edges: DataFrame, hops: int = 3, precision: int = 10
) -> DataFrame:
    """Return ``(id, reach)``: the estimated number of accounts each one reaches within ``hops`` hops, itself included.

    Every account holds a HyperLogLog sketch of at most ``2**precision`` bytes, and at each hop merges in its
    followees' sketches (Boldi, Rosa and Vigna, 2011). The default precision gives a standard error of 3.3 percent.
    """
    if hops < 1:
        raise ValueError(f"hops must be at least 1, not {hops}")
    if not 4 <= precision <= 21:
        raise ValueError(f"precision must be from 4 to 21, not {precision}")
    follows = edges.where("src <> dst")
    with block_graph(
        follows, distinct=True, load=_sketch_load(follows, precision)
    ) as graph:
        return estimate_reach(graph, hops, precision)


def _assign_strata(graph: BlockGraph, max_hops: int) -> DataFrame:
    """Return ``(id, importance, stratum)``, where ``stratum`` is ``floor(log2(importance))``.

    Importance is an account's share of all walks of each length, summed over the lengths. Walks are cheap to count,
    and they identify the few accounts with far greater reach than the rest.
    """
    state = graph.start(lambda ids: {"importance": 0.0, "walks": np.ones(len(ids))})
    num_accounts = total_walks = graph.accounts
    for _ in range(max_hops):
        if total_walks >= num_accounts * num_accounts / 2:
            break

        def extend_walks(
            block: Block, messages: np.ndarray, total_walks: float = total_walks
        ) -> Block:
            walks = np.minimum(np.ones_like(block["walks"]) + messages, num_accounts)
            return {
                "importance": block["importance"] + block["walks"] / total_walks,
                "walks": walks,
            }

        state = graph.step(state, extend_walks, backward=lambda block: block["walks"])
        total_walks = sum(graph.save(state, lambda block: block["walks"].sum()))
    scored = graph.store(
        [state],
        "id bigint, importance double",
        lambda ids, block: [ids, block["importance"] + block["walks"] / total_walks],
    )
    return scored.frame.selectExpr("*", "int(floor(log2(importance))) AS stratum")


def _stratified_sample(
    accounts: DataFrame, sample_size: int, seed: int
) -> list[tuple[int, float]]:
    """Sample about ``sample_size`` ids, allocated to strata by importance, and return each with its sampling weight."""
    strata = (
        accounts.groupBy("stratum")
        .agg(F.count("*").alias("members"), F.sum("importance").alias("mass"))
        .collect()
    )
    total_importance = sum(row.mass for row in strata)
    rates = [
        (
            row.stratum,
            max(
                MIN_SAMPLES_PER_STRATUM,
                round(sample_size * row.mass / total_importance),
            )
            / row.members,
        )
        for row in strata
    ]
    with_rates = accounts.join(
        F.broadcast(
            create_local_df(accounts.sparkSession, rates, "stratum int, rate double")
        ),
        "stratum",
    )
    sampled = sorted(
        with_rates.where(uniform_draw(seed, "id") < F.col("rate"))
        .select("stratum", "id")
        .collect()
    )
    stratum_sizes = {row.stratum: row.members for row in strata}
    sample_counts = Counter(row.stratum for row in sampled)
    return [
        (row.id, stratum_sizes[row.stratum] / sample_counts[row.stratum])
        for row in sampled
    ]


def approximate_hop_plot(
    edges: DataFrame, max_hops: int = 10, sample_size: int = 900, seed: int = 42
) -> DataFrame:
    """Return ``(hops, pairs)``: the estimated number of ordered pairs within each hop count, self-pairs included.

    Runs exact searches over the whole graph from a stratified sample of accounts. Each search uses one bit, so the
    state is about 130 bytes per account, an eighth of what a cardinality sketch of similar accuracy would need.
    """
    spark = edges.sparkSession
    load = sample_size // (4 * WORD_BITS) + 1
    with scratch_scope(spark), block_graph(
        edges.where("src <> dst"), distinct=True, load=load
    ) as graph:
        pair_counts = weighted_reach(
            graph,
            _stratified_sample(_assign_strata(graph, max_hops), sample_size, seed),
            max_hops,
        )
    return create_local_df(spark, enumerate(pair_counts, 1), "hops int, pairs double")
