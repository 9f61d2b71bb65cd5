"""Weighted counts of the accounts reachable from sampled sources within each number of hops."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np

from followgraph.blocks.graph import Block, BlockGraph
from followgraph.blocks.searches import source_bits
from followgraph.functions.bits import WORD_BITS


def _advance_hop(block: Block, arrived: np.ndarray) -> Block:
    seen = block["seen"] | arrived
    return {"seen": seen, "grown": seen != block["seen"]}


def _count_seen_bits(masks: list[tuple[int, int]], block: Block) -> np.ndarray:
    return np.array(
        [
            np.bitwise_count(block["seen"][word] & np.uint64(mask)).sum()
            for word, mask in masks
        ],
        np.int64,
    )


def weighted_reach(
    graph: BlockGraph, sample: Sequence[tuple[int, float]], max_hops: int
) -> list[float]:
    """Return the weighted total reach of the ``(id, weight)`` sources for each hop count from 1 to ``max_hops``."""
    sources = [id_ for id_, _ in sample]
    weight_masks = defaultdict(int)
    for source_idx, (_, weight) in enumerate(sample):
        weight_masks[source_idx // WORD_BITS, weight] |= 1 << source_idx % WORD_BITS
    count_seen = partial(
        _count_seen_bits, [(word, mask) for (word, _), mask in weight_masks.items()]
    )
    state = graph.start(lambda ids: {"seen": source_bits(sources, ids), "grown": True})
    totals = []
    for _ in range(max_hops):
        state = graph.step(
            state, _advance_hop, lambda block: block["seen"] * block["grown"]
        )
        counts = sum(graph.save(state, count_seen))
        totals.append(
            math.fsum(
                count * weight
                for count, (_, weight) in zip(counts, weight_masks, strict=True)
            )
        )
    return totals
