"""Deterministic edge sampling. Edges are selected by a hash of their endpoints, so row order has no effect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from followgraph.functions.draws import uniform_draw
from followgraph.operators.edges import bundle_edges, count_edge_copies
from followgraph.plans.snapshot import store

OVERSAMPLING = 100


def sample_edges(edges: DataFrame, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Sample each distinct edge with probability ``fraction`` and return ``(src, dst, copies)``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return count_edge_copies(edges.where(uniform_draw(seed, "src", "dst") < fraction))


def sample_sources(
    edges: DataFrame, fraction: float = 0.3, k: int = 1, seed: int = 42
) -> DataFrame:
    """Return ``k`` random edges from a sample as ``(id, dst)``, where ``id`` serves as a traversal source.

    An account is selected with probability proportional to its out-degree. The edges with the lowest hash values are
    selected, so a much smaller sample also contains them; the fraction is increased only if it yields too few rows.
    """
    trial_fraction = OVERSAMPLING * k / max(edges.count(), 1)
    while True:
        sampled = sample_edges(edges, min(trial_fraction, fraction), seed)
        selected = store(
            sampled.orderBy(uniform_draw(seed, "src", "dst"), "src", "dst").limit(k)
        )
        if selected.rows == k or trial_fraction >= fraction:
            return selected.frame.selectExpr("src AS id", "dst")
        trial_fraction *= OVERSAMPLING


def sample_edge_rows(
    edges: DataFrame, fraction: float = 0.3, k: int = 1, seed: int = 42
) -> DataFrame:
    """Return ``k`` uniformly chosen ``(src, dst)`` rows from a sample that draws duplicate edges independently."""
    if not 0 <= fraction <= 1 or k < 0:
        raise ValueError(
            "fraction must lie between 0 and 1, and k must not be negative"
        )
    copies = bundle_edges(edges).selectExpr(
        "src", "dst", "explode(sequence(bundle, bundle + copies - 1)) AS copy"
    )
    sample_key = uniform_draw(seed, "src", "dst", "copy")
    return (
        copies.where(sample_key < fraction)
        .orderBy(sample_key, "src", "dst")
        .limit(k)
        .drop("copy")
    )
