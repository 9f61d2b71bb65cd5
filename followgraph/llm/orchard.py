"""Nearest-neighbor search in a codebook using Orchard's algorithm (1991), vectorized over integer points.

Each entry has a list of the other entries, sorted by distance. For each point, the search scans the neighbor list of
the current best entry and switches lists whenever it finds a closer one. It stops at the first neighbor more than twice
as far from the best entry as the point is, which the triangle inequality rules out. No entry is evaluated twice.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class NearestNeighborResult(NamedTuple):
    """Each point's nearest entry index and squared distance, plus the total number of distance computations."""

    indexes: np.ndarray
    errors: np.ndarray
    measured: int


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)


class OrchardIndex:
    """A codebook with a precomputed, sorted neighbor list for each entry."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        pairwise_distances = np.stack(
            [_squared_lengths(entries - entry) for entry in entries]
        )
        # Each entry sorts last in its own list, where it acts as a sentinel that ends the scan.
        np.fill_diagonal(pairwise_distances, np.iinfo(np.int64).max)
        self._neighbors = np.argsort(pairwise_distances, kind="stable").ravel()
        self._gaps = np.sort(pairwise_distances).ravel()

    def nearest(self, points: np.ndarray) -> NearestNeighborResult:
        """Find the nearest entry for all points in lockstep, starting from entry 0. Ties go to the lowest index."""
        num_entries = len(self.entries)
        active = np.arange(len(points))
        best_indices = np.zeros_like(active)
        best_distances = _squared_lengths(points - self.entries[0])
        # Each point's cursor is an offset into the flattened neighbor lists.
        cursors = np.zeros_like(active)
        visited = np.zeros(len(points) * num_entries, bool)
        visited[::num_entries] = True
        while len(
            active := active[self._gaps[cursors[active]] <= 4 * best_distances[active]]
        ):
            candidates = self._neighbors[cursors[active]]
            cursors[active] += 1
            unvisited = np.flatnonzero(~visited[active * num_entries + candidates])
            rows = active[unvisited]
            candidates = candidates[unvisited]
            visited[rows * num_entries + candidates] = True
            distances = _squared_lengths(
                points.take(rows, axis=0) - self.entries.take(candidates, axis=0)
            )
            improved = np.flatnonzero(
                distances < best_distances[rows] + (candidates < best_indices[rows])
            )
            rows = rows[improved]
            candidates = candidates[improved]
            best_indices[rows], best_distances[rows], cursors[rows] = (
                candidates,
                distances[improved],
                candidates * num_entries,
            )
        return NearestNeighborResult(
            best_indices, best_distances, np.count_nonzero(visited)
        )
