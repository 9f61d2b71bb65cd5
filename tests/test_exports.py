"""Tests for export formats and overwrite behavior."""

import pytest

from followgraph.jobs.edge_files import export_adjacency_lists, export_follower_counts
from followgraph.jobs.ranking import export_top_ranked
from tests import brute_force
from tests.builders import CLEAN_GRAPH, edge_table, collect_dict, read_output_lines


def test_follower_count_export_fails_fast_on_existing_output_unless_replace_is_set(
    spark, tmp_path
):
    output_paths = {"tuple": f"{tmp_path}/tuples", "row": f"{tmp_path}/rows"}
    export_follower_counts(edge_table(spark, [(1, 9)]), {"row": output_paths["row"]})
    edges = edge_table(spark, [(1, 2), (1, 2), (2, 3)])
    with pytest.raises(FileExistsError):
        export_follower_counts(edges, output_paths)
    assert (
        read_output_lines(output_paths["tuple"]),
        read_output_lines(output_paths["row"]),
    ) == ([], ["[9,1]"])
    export_follower_counts(edges, output_paths, replace=True)
    assert [sorted(read_output_lines(path)) for path in output_paths.values()] == [
        ["(2,2)", "(3,1)"],
        ["[2,2]", "[3,1]"],
    ]


def test_adjacency_list_export_overwrites_existing_output(spark, tmp_path):
    export_adjacency_lists(edge_table(spark, CLEAN_GRAPH), f"{tmp_path}/out")
    adjacency_df = export_adjacency_lists(
        edge_table(spark, [(0, 10), (0, 9), (0, 10)]), f"{tmp_path}/out"
    )
    assert sorted(read_output_lines(tmp_path / "out")) == ["0,9,10,10", "10", "9"]
    assert collect_dict(adjacency_df) == {0: (3, "9,10,10"), 9: (0, ""), 10: (0, "")}


def test_top_ranked_export_sorts_descending_and_fails_on_existing_output(
    spark, tmp_path
):
    export_top_ranked(edge_table(spark, CLEAN_GRAPH), f"{tmp_path}/out", k=3)
    ranks = brute_force.pagerank(CLEAN_GRAPH, 10)
    output_rows = [
        line.strip("()").split(",") for line in read_output_lines(tmp_path / "out")
    ]
    expected = sorted(ranks.items(), key=lambda item: -item[1])[:3]
    assert [(int(id_), float(pr)) for id_, pr in output_rows] == [
        pytest.approx(item) for item in expected
    ]
    with pytest.raises(FileExistsError):
        export_top_ranked(edge_table(spark, CLEAN_GRAPH), f"{tmp_path}/out")
