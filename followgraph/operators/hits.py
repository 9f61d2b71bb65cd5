"""HITS hub and authority scores (Kleinberg, 1999)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from followgraph.blocks.graph import block_graph


def compute_hits(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute ``(id, hub, authority)`` starting from uniform hub scores. Each score column is normalized to sum to 1.

    Each iteration sets an account's authority to the sum of its followers' hub scores, then its hub score to the
    sum of its followees' authorities. Duplicate edges and self-loops are ignored. Both updates run in a single job,
    since normalization can be deferred until their totals are known.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    with block_graph(edges.where("src <> dst"), distinct=True) as graph:
        state, hub_total = graph.start(lambda ids: {"hub": np.ones(len(ids))}), 1.0
        for _ in range(iterations):
            state = graph.step(
                state,
                lambda block, messages: {
                    "authority": np.zeros_like(block["hub"]) + messages
                },
                forward=lambda block, total=hub_total: block["hub"] / total,
            )
            state = graph.step(
                state,
                lambda block, messages: {
                    **block,
                    "hub": np.zeros_like(block["authority"]) + messages,
                },
                backward=lambda block: block["authority"],
            )
            block_totals = graph.save(
                state, lambda block: (block["hub"].sum(), block["authority"].sum())
            )
            hub_total, authority_total = (
                math.fsum(sums) or 1.0 for sums in zip(*block_totals, strict=True)
            )
        return graph.store(
            [state],
            "id bigint, hub double, authority double",
            lambda ids, block: [
                ids,
                block["hub"] / hub_total,
                block["authority"] / authority_total,
            ],
        ).frame
