"""Tests for partition sizing in degree aggregation."""

from followgraph.operators.degrees import account_degrees
from tests.builders import ring_graph
from tests.measures import largest_partition_fraction


def test_degree_aggregation_uses_enough_partitions(spark, small_tasks):
    assert largest_partition_fraction(account_degrees(ring_graph(spark, 10_000))) < 0.05
