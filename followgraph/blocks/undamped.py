"""Undamped PageRank on a block graph, run for a fixed number of iterations."""

from __future__ import annotations

import logging
import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from followgraph.blocks.graph import Block, block_graph

log = logging.getLogger(__name__)


def _count_out_edges(block: Block, arrived: np.ndarray) -> Block:
    out_degrees = np.zeros_like(block["pr"]) + arrived
    return {
        **block,
        "out_edges": out_degrees.astype(
            np.min_scalar_type(int(out_degrees.max(initial=0)))
        ),
    }


def _rank_contributions(block: Block) -> np.ndarray:
    return block["pr"] / np.maximum(block["out_edges"], 1)


def _update_ranks(spread: float, block: Block, arrived: np.ndarray) -> Block:
    return {**block, "pr": np.full_like(block["pr"], spread) + arrived}


def _totals(block: Block) -> tuple[float, float]:
    return block["pr"].sum(), block["pr"][block["out_edges"] == 0].sum()


def iterate_ranks(
    edges: DataFrame, iterations: int, extra_accounts: DataFrame | None = None
) -> DataFrame:
    """Run PageRank from uniform ranks and return ``(id, pr)`` for all edge endpoints and ``extra_accounts (id)``."""
    with block_graph(edges, extra_accounts) as graph:
        uniform_weight = 1 / max(graph.accounts, 1)
        state = graph.start(lambda ids: {"pr": np.full(len(ids), uniform_weight)})
        state = graph.step(
            state, _count_out_edges, backward=lambda block: np.ones_like(block["pr"])
        )
        dangling_mass = math.fsum(
            block_mass for _, block_mass in graph.save(state, _totals)
        )
        for iteration in range(1, iterations + 1):
            state = graph.step(
                state,
                partial(_update_ranks, dangling_mass * uniform_weight),
                _rank_contributions,
            )
            total_rank, dangling_mass = map(
                math.fsum, zip(*graph.save(state, _totals), strict=True)
            )
            log.info("iteration %d: total rank %.12f", iteration, total_rank)
        return graph.store(
            [state], "id bigint, pr double", lambda ids, block: [ids, block["pr"]]
        ).frame
