"""Shuffle cost of computing HITS hub and authority scores."""

import numpy as np
import pytest

from followgraph.operators.hits import compute_hits
from tests.builders import large_graph
from tests.measures import shuffled


def test_hits_shuffles_scores_without_ids(spark, in_blocks):
    edges = large_graph(spark, 10_000)
    with shuffled(spark) as shuffle_metrics:
        ids, *scores = np.array(compute_hits(edges).collect()).T
    (src, dst), hub = np.array(
        edges.where("src <> dst").distinct().collect()
    ).T, np.ones(10_000)
    for _ in range(10):
        authority = np.bincount(dst, hub[src], 10_000)
        hub = np.bincount(src, authority[dst], 10_000)
    assert sorted(ids) == sorted({*src, *dst})
    for actual, expected in zip(scores, (hub, authority), strict=True):
        assert actual == pytest.approx(
            expected[ids.astype(int)] / expected.sum(), rel=1e-9, abs=0
        )
    assert shuffle_metrics.bytes < 2_800_000
