"""Landmark labeling: each account's distances to and from a few landmarks, collected in the account's own block."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from followgraph.blocks.graph import STEPS_PER_SAVE, Block, BlockGraph, block_graph
from followgraph.blocks.searches import search
from followgraph.plans.snapshot import Snapshot

_LABEL_TYPE = "array<struct<dist: int, bits: bigint>>"


def _record_visits(block: Block) -> list[tuple]:
    """Return ``(direction, dist, indices, bits)`` records for the hops since the last checkpoint."""
    visits = list(block["notes"]) if block["dist"] % STEPS_PER_SAVE else []
    for direction, words in enumerate(block["fresh"]):
        for bits in words:
            indices = np.flatnonzero(bits).astype(np.int32)
            visits.append((direction, block["dist"], indices, bits[indices]))
    return visits


def _build_labels(num_accounts: int, visits: list[tuple], direction: int) -> pa.Array:
    levels = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.uint64))]
    levels += [
        (indices, np.full_like(indices, dist), bits)
        for dir_, dist, indices, bits in visits
        if dir_ == direction
    ]
    indices, dists, bits = map(np.concatenate, zip(*levels, strict=True))
    order = np.argsort(indices, kind="stable")
    end_offsets = np.cumsum(np.bincount(indices, minlength=num_accounts))
    entries = pa.StructArray.from_arrays(
        [dists[order], bits[order].view(np.int64)], ["dist", "bits"]
    )
    return pa.ListArray.from_arrays(np.r_[0, end_offsets].astype(np.int32), entries)


def _columns(ids: np.ndarray, costs: Block, *layers: Block) -> list:
    visits = [visit for layer in layers for visit in layer["notes"]]
    paths_in, paths_out = (pa.array(paths.astype(np.int64)) for paths in costs["paths"])
    return [
        ids,
        _build_labels(len(ids), visits, 1),
        _build_labels(len(ids), visits, 0),
        paths_out,
        paths_in,
    ]


def _extend_paths(block: Block, *arrived: np.ndarray) -> Block:
    return {**block, "paths": [block["ordinary"] * paths for paths in arrived]}


def _estimate_search_costs(graph: BlockGraph, landmarks: Sequence[int]) -> RDD:
    """Count each account's incoming and outgoing one- and two-hop ``paths`` that avoid landmarks; return the state."""
    state = graph.start(
        lambda ids: {
            "ordinary": 1.0 - np.isin(ids, np.array(landmarks, np.int64)),
            "paths": [0, 0],
        }
    )
    for _ in range(2):
        send_fns = (
            lambda block, direction=direction: block["ordinary"]
            + block["paths"][direction]
            for direction in range(2)
        )
        state = graph.step(state, _extend_paths, *send_fns)
    graph.save(state, len, keep=True)
    return state


def build_landmark_labels(edges: DataFrame, landmarks: Sequence[int]) -> Snapshot:
    """Build a snapshot of ``(id, leaving, arriving, paths_out, paths_in)`` for at most 64 landmarks.

    ``leaving`` and ``arriving`` list the distances to and from the landmarks, each with a bitmask of the landmarks at
    that distance. ``paths_out`` and ``paths_in`` count the one- and two-hop paths that start or end at the account,
    respectively, and contain no landmark.
    """
    with block_graph(edges, distinct=True, load=2) as graph:
        states = [
            _estimate_search_costs(graph, landmarks),
            *search(graph, landmarks, note=_record_visits, keep=True),
        ]
        schema = f"id bigint, leaving {_LABEL_TYPE}, arriving {_LABEL_TYPE}, paths_out bigint, paths_in bigint"
        return graph.store(states, schema, _columns)
