"""One-dimensional k-means for several values of k at once, without initial centroids.

Spark aggregates the points into *cells* (narrow histogram bins), which are then clustered exactly. Unlike Lloyd's
algorithm, this can't get stuck in a local optimum on long-tailed follower counts. Each pass over the distinct values
splits the cells with the highest sum of squared errors (SSE), until a lower bound proves the clusterings near-optimal.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from followgraph.operators.kmeans import Cluster, ValueHistogram
from followgraph.sources.tables import create_local_df

SPLITS_PER_PASS = 32
PIECES_PER_SPLIT = 8


def _split_highest_error_cells(
    histogram: ValueHistogram, cells: Sequence[Cluster]
) -> list[Cluster]:
    """Split the cells with the highest SSE into equal-width subcells, leaving the others unchanged."""
    splittable = sorted(
        (i for i, cell in enumerate(cells) if cell.low < cell.high),
        key=lambda i: -cells[i].sse,
    )
    selected = set(splittable[:SPLITS_PER_PASS])
    centers = {
        center
        for i in selected
        for center in np.linspace(cells[i].low, cells[i].high, PIECES_PER_SPLIT)
    }
    # A sentinel center at the near edge of each adjacent cell keeps other cells' values out of the subcells.
    sentinels = {cells[i - 1].high for i in selected if i} | {
        cells[i + 1].low for i in selected if i + 1 < len(cells)
    }
    [clusters] = histogram.update([sorted(centers | sentinels)])
    subcells = [
        cluster for cluster in clusters if cluster.size and cluster.previous in centers
    ]
    return sorted(
        [*subcells, *(cell for i, cell in enumerate(cells) if i not in selected)],
        key=lambda cell: cell.low,
    )


def _lower_bound(cells: Sequence[Cluster], k: int, best_sse: float) -> float:
    """Return a lower bound on the SSE of any k-clustering, given the ``best_sse`` achievable without splitting cells.

    The optimum splits at most k - 1 cells, whose within-cell SSE sums to at most E. Moving their points to the cell
    means keeps those cells intact and adds at most sqrt(E) to the square root of its SSE; moving them back adds E.
    """
    within_cell_sse = sum(sorted((cell.sse for cell in cells), reverse=True)[: k - 1])
    return (
        max(
            0.0,
            math.sqrt(max(0.0, best_sse - within_cell_sse))
            - math.sqrt(within_cell_sse),
        )
        ** 2
    )


def _range_errors(cells: Sequence[Cluster]) -> np.ndarray:
    """Return a matrix where ``[i, j]`` is the SSE of ``cells[i:j]`` as one cluster, or infinity for an empty range."""
    size, mean, sse = np.array(
        [(cell.size, cell.centroid, cell.sse) for cell in cells], dtype=float
    ).T
    errors = np.full((len(cells) + 1, len(cells) + 1), np.inf)
    for start in range(len(cells)):
        weight = size[start:]
        offset = mean[start:] - mean[start]
        between_cell_sse = np.cumsum(weight * offset**2) - np.cumsum(
            weight * offset
        ) ** 2 / np.cumsum(weight)
        errors[start, start + 1 :] = np.cumsum(sse[start:]) + between_cell_sse
    return errors


def _find_optimal_boundaries(errors: np.ndarray, k: int) -> list[int]:
    """Find the ``k + 1`` cluster boundaries that minimize SSE, using dynamic programming (Bellman, 1973)."""
    min_errors, backpointers = errors[0], []
    for _ in range(k - 1):
        candidate_errors = min_errors[:, None] + errors
        backpointers.append(candidate_errors.argmin(axis=0))
        min_errors = candidate_errors.min(axis=0)
    boundaries = [len(errors) - 1]
    for predecessors in reversed(backpointers):
        boundaries.append(int(predecessors[boundaries[-1]]))
    return [0, *reversed(boundaries)]


def _summarize_cells(
    cells: Sequence[Cluster],
) -> tuple[float, float, int, float, float]:
    size = sum(cell.size for cell in cells)
    mean = sum(cell.size * cell.centroid for cell in cells) / size
    sse = sum(cell.sse + cell.size * (cell.centroid - mean) ** 2 for cell in cells)
    return cells[0].low, cells[-1].high, size, mean, sse


def find_best_clusterings(
    points: DataFrame, ks: Iterable[int] = range(2, 9), approx_factor: float = 1.01
) -> DataFrame:
    """Cluster the points into k ranges for each feasible k, returning ``(k, cid, low, high, size, centroid, sse)``.

    The total SSE for each k is at most ``approx_factor`` times the optimum, for any number and distribution of points.
    """
    histogram, ks, rows = ValueHistogram(points), list(ks), []
    cells = [cell for cell in histogram.update([[0.0]])[0] if cell.size]
    while cells:
        errors = _range_errors(cells)
        clusterings = {
            k: [
                _summarize_cells(cells[start:end])
                for start, end in pairwise(_find_optimal_boundaries(errors, k))
            ]
            for k in ks
            if k <= len(cells)
        }
        rows = [
            (k, cid, *cluster)
            for k, clusters in clusterings.items()
            for cid, cluster in enumerate(clusters)
        ]
        sse_by_k = {
            k: sum(cluster[-1] for cluster in clusters)
            for k, clusters in clusterings.items()
        }
        converged = all(
            k in sse_by_k
            and sse_by_k[k] <= approx_factor * _lower_bound(cells, k, sse_by_k[k])
            for k in ks
        )
        if converged or not any(cell.low < cell.high for cell in cells):
            break
        cells = _split_highest_error_cells(histogram, cells)
    schema = "k int, cid int, low double, high double, size bigint, centroid double, sse double"
    return create_local_df(points.sparkSession, rows, schema)
