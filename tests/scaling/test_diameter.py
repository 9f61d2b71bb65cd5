"""Tests for the shuffle cost of estimating a bound on the graph diameter."""

from followgraph.operators.multi_source import estimate_diameter
from tests import brute_force
from tests.builders import id_table, ring_graph
from tests.measures import shuffled


def test_bfs_sweeps_shuffle_only_bitmasks(spark, in_blocks):
    with shuffled(spark) as shuffle_metrics:
        [(src, dst, dist)] = estimate_diameter(
            ring_graph(spark), id_table(spark, range(0, 2100, 30))
        ).collect()
    expected_distances = brute_force.distances(ring_graph(spark).collect(), src)
    assert dist == expected_distances[dst] == max(expected_distances.values())
    assert shuffle_metrics.bytes < 1_500_000
