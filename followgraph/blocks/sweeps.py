"""BFS sweeps that find the farthest account without outputting every visited account."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from followgraph.blocks.graph import Block, BlockGraph
from followgraph.blocks.searches import search


def _record_farthest(block: Block) -> list[tuple[int, int, int]]:
    """Return ``(dist, index, direction)`` of the last account per direction in the block's latest nonempty frontier."""
    frontiers = (np.flatnonzero(words.any(axis=0)) for words in block["fresh"])
    return (
        [
            (block["dist"], idx[-1], direction)
            for direction, idx in enumerate(frontiers)
            if len(idx)
        ]
        or block["notes"]
        or []
    )


def _columns(ids: np.ndarray, block: Block) -> list:
    dists, indices, directions = np.array(block["notes"], np.int64).reshape(-1, 3).T
    return [dists, ids[indices], directions]


def find_farthest(
    graph: BlockGraph, sources: Sequence[int], forward: bool, backward: bool
) -> tuple[int, int, bool]:
    """Return the maximum BFS distance, the highest id at that distance, and whether the forward search found it."""
    states = search(graph, sources, forward, backward, _record_farthest)
    snapshot = graph.store(states, "dist bigint, id bigint, way bigint", _columns)
    candidates = snapshot.frame.selectExpr(
        "dist", "id", f"way = 0 AND {forward} AS forward"
    )
    farthest = candidates.orderBy(candidates.columns, ascending=False).first()
    snapshot.discard()
    return tuple(farthest or (0, max(sources), forward))
