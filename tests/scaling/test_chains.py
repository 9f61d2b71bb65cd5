"""Tests for undamped PageRank on a large graph."""

import pytest

from followgraph.jobs.ranking import rank_chains
from tests.measures import shuffled


def test_pagerank_on_long_chains_shuffles_only_contributions(
    spark, tmp_path, in_blocks
):
    with shuffled(spark) as shuffle_metrics:
        top_rows = rank_chains(spark, f"{tmp_path}/out", 100).orderBy("place").collect()
    assert [row.id for row in top_rows] == [*range(11, 101), *range(111, 121)]
    assert [row.pr for row in top_rows] == pytest.approx([1.01**10 / 100**2] * 100)
    assert shuffle_metrics.bytes < 400_000
