"""Multi-source breadth-first search on a block graph, with one bit per source. Only frontier bits are propagated."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark import RDD

from followgraph.blocks.graph import STEPS_PER_SAVE, Block, BlockGraph
from followgraph.functions.bits import WORD_BITS


def source_bits(sources: Sequence[int], ids: np.ndarray) -> np.ndarray:
    """Build bitsets with one row of words per 64 sources. Each source present in ``ids`` has its own bit set."""
    word_dtype = np.min_scalar_type(2 ** min(len(sources), WORD_BITS) - 1)
    bits = np.zeros((-(-len(sources) // WORD_BITS), len(ids)), word_dtype)
    for source_idx, account_idx in enumerate(
        np.searchsorted(ids, np.array(sources, np.int64))
    ):
        if account_idx < len(ids) and ids[account_idx] == sources[source_idx]:
            bits[source_idx // WORD_BITS, account_idx] |= word_dtype.type(
                1 << source_idx % WORD_BITS
            )
    return bits


def _init_search_state(sources: Sequence[int], ways: int, ids: np.ndarray) -> Block:
    bits = np.stack([source_bits(sources, ids)] * ways)
    return {"seen": bits, "fresh": bits, "dist": 0, "notes": None}


def _advance_frontier(
    note: Callable[[Block], object], block: Block, *arrived: np.ndarray
) -> Block:
    frontier = np.stack(
        [
            incoming & ~seen
            for incoming, seen in zip(arrived, block["seen"], strict=True)
        ]
    )
    return {
        "seen": block["seen"] | frontier,
        "fresh": frontier,
        "dist": block["dist"] + 1,
        "notes": note(block),
    }


def search(
    graph: BlockGraph,
    sources: Sequence[int],
    forward: bool = True,
    backward: bool = True,
    note: Callable[[Block], object] = lambda block: None,
    keep: bool = False,
) -> list[RDD]:
    """Run BFS to completion from a bounded list of sources. Return the final state, or all checkpoints if ``keep``.

    ``seen`` (the visited set) and ``fresh`` (the frontier) are indexed by direction (forward first), word and account.
    The ``note`` callback runs on each block before every hop, and its result replaces the block's ``notes``.
    """
    send_fns = {
        "forward": (lambda block: block["fresh"][0]) if forward else None,
        "backward": (lambda block: block["fresh"][-1]) if backward else None,
    }
    state = graph.start(partial(_init_search_state, sources, forward + backward))
    checkpoints = []
    active = True
    while active:
        for _ in range(STEPS_PER_SAVE):
            state = graph.step(state, partial(_advance_frontier, note), **send_fns)
        active = any(graph.save(state, lambda block: block["fresh"].any(), keep))
        checkpoints = [*checkpoints, state] if keep else [state]
    return checkpoints
