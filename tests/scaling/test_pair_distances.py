"""Shuffle cost of building a distance index."""

from followgraph.jobs.distance_index import DistanceIndex
from tests.builders import edge_table, collect_dict, ring_graph
from tests.measures import shuffled


def test_index_build_aggregates_labels_within_account_partitions(
    spark, tmp_path, in_blocks
):
    index = DistanceIndex(spark, f"{tmp_path}/index")
    with shuffled(spark) as shuffle_metrics:
        index.build(ring_graph(spark))
    distances_df = index.distances(
        edge_table(spark, [(100, 101), (100, 103), (100, 107)])
    )
    assert collect_dict(distances_df.drop("src")) == {101: 1, 103: 2, 107: 3}
    assert shuffle_metrics.bytes < 1_300_000
