"""Shuffle cost of finding strongly connected components in a large graph."""

from followgraph.operators.components import strongly_connected_components
from tests.builders import edge_table, collect_dict, ring_graph
from tests.measures import shuffled


def test_giant_component_edges_are_not_joined(spark, in_blocks):
    follower_ids = range(5000, 5200)
    edges = ring_graph(spark).union(
        edge_table(
            spark, [(1, -1), (-1, -2), (-2, -1), *((id_, 3) for id_ in follower_ids)]
        )
    )
    with shuffled(spark) as shuffle_metrics:
        actual = collect_dict(strongly_connected_components(edges))
    expected = dict.fromkeys(range(2000), (0, 2000, False)) | dict.fromkeys(
        [-1, -2], (-2, 2, True)
    )
    assert actual == expected | {id_: (id_, 1, False) for id_ in follower_ids}
    assert shuffle_metrics.bytes < 750_000
