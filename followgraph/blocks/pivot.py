"""Forward and backward reachability from a pivot, the account with the highest product of in- and out-degree."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from followgraph.blocks.graph import Block, block_graph
from followgraph.blocks.searches import search
from followgraph.plans.snapshot import Snapshot


def _ones(block: Block) -> np.ndarray:
    return np.ones(len(block["ids"]))


def _count_paths(block: Block, in_edges: np.ndarray, out_edges: np.ndarray) -> Block:
    path_counts = _ones(block) * in_edges * out_edges
    pivot_candidate = (
        (path_counts.max(), int(block["ids"][path_counts.argmax()]))
        if len(path_counts)
        else (-1, 0)
    )
    return {"through": path_counts > 0, "best": pivot_candidate}


def _columns(ids: np.ndarray, counted: Block, found: Block) -> list:
    return [ids, counted["through"], *(found["seen"][:, 0] != 0)]


def search_from_pivot(edges: DataFrame) -> tuple[int, Snapshot]:
    """Return the pivot id and a snapshot of ``(id, through, reached, reaching)``.

    ``through`` marks accounts with both incoming and outgoing edges.
    """
    with block_graph(edges) as graph:
        count_state = graph.step(
            graph.start(lambda ids: {"ids": ids}), _count_paths, _ones, _ones
        )
        _, pivot = max(graph.save(count_state, lambda block: block["best"], keep=True))
        schema = "id bigint, through boolean, reached boolean, reaching boolean"
        return pivot, graph.store(
            [count_state, *search(graph, [pivot])], schema, _columns
        )
