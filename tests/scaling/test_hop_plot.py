"""Tests for the shuffle cost of computing a hop plot."""

import pytest

from followgraph.operators.reach import approximate_hop_plot
from tests import brute_force
from tests.builders import collect_dict, ring_graph
from tests.measures import shuffled


def test_hop_plot_shuffles_only_updated_sketch_words(spark, in_blocks):
    with shuffled(spark) as shuffle_metrics:
        plot = collect_dict(approximate_hop_plot(ring_graph(spark)))
    # By symmetry, every account in a ring has the same distance distribution.
    distances = brute_force.distances(ring_graph(spark).collect(), 0).values()
    assert plot == pytest.approx(
        {hops: 2000 * sum(dist <= hops for dist in distances) for hops in range(1, 11)}
    )
    assert shuffle_metrics.bytes < 4_200_000
