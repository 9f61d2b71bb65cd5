"""Tests for shortest-path operators and traversal jobs."""

from collections import Counter

import pytest

from followgraph.functions.bits import bit_mask
from followgraph.jobs import traversal as jobs
from followgraph.operators import brokers, multi_source, traversal
from followgraph.plans import settings
from tests import brute_force
from tests.builders import (
    CLEAN_GRAPH,
    LEAST_ID,
    SMALL_BROADCASTS,
    chain_edges,
    edge_lines,
    edge_table,
    id_table,
    collect_dict,
    messy_graph,
    collect_rows,
    write_text,
    read_output_lines,
)
from tests.failures import Interrupted, count_calls
from tests.measures import shuffled

UNREACHED = dict.fromkeys(range(1, 8))


@pytest.mark.parametrize(
    ("source", "reached"),
    [(1, {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}), (5, {5: 0}), (99, {99: 0})],
)
def test_shortest_paths(spark, source, reached):
    assert (
        collect_dict(traversal.shortest_paths(edge_table(spark, CLEAN_GRAPH), source))
        == UNREACHED | reached
    )


def test_bfs_state(spark):
    expected = dict.fromkeys([5, 6, 7], ("U", None)) | {
        2: ("V", 0),
        3: ("V", 1),
        1: ("A", 2),
        4: ("A", 2),
    }
    assert (
        collect_dict(traversal.bfs_state(edge_table(spark, CLEAN_GRAPH), hops=2))
        == expected
    )


def test_completed_routes_are_not_reshuffled(spark):
    pairs = [(0, id_) for id_ in range(100, 20_100)] + chain_edges(range(9))
    with settings.session_options(spark, SMALL_BROADCASTS), shuffled(
        spark
    ) as shuffle_metrics:
        routes = collect_dict(
            traversal.shortest_path_routes(edge_table(spark, pairs), source=0).select(
                "id", "route"
            )
        )
    expected = {id_: ",".join(map(str, range(id_ + 1))) for id_ in range(9)}
    assert routes == expected | {id_: f"0,{id_}" for id_ in range(100, 20_100)}
    assert shuffle_metrics.bytes / len(pairs) < 85


def test_routes_along_a_long_chain(spark):
    routes = collect_dict(
        traversal.shortest_path_routes(
            edge_table(spark, chain_edges([*range(40), 0])), source=0
        )
    )
    assert routes == {
        id_: (id_, id_ - 1 if id_ else None, ",".join(map(str, range(id_ + 1))))
        for id_ in range(40)
    }


@pytest.mark.parametrize("source", [1, 9999])
def test_route_brokers(spark, either_plan, source):
    pairs = (
        messy_graph(13)
        + chain_edges([2, 700, 701, 703, 704, 705, 706])
        + chain_edges([700, 702, 703, 1])
    )
    paths_by_id = brute_force.shortest_paths(pairs, source)
    actual = collect_dict(brokers.route_brokers(edge_table(spark, pairs), source))
    assert actual.keys() == paths_by_id.keys()
    for id_, account_paths in paths_by_id.items():
        betweenness = sum(
            sum(id_ in path[:-1] for path in paths) / len(paths)
            for paths in paths_by_id.values()
        )
        assert actual[id_] == pytest.approx(
            (len(account_paths[0]) - 1, len(account_paths), betweenness)
        )


def test_bit_masks_are_signed_64_bit_integers():
    assert [bit_mask(bits) for bits in ([], [0, 2], [64, 0], [63], range(64))] == [
        0,
        5,
        1,
        LEAST_ID,
        -1,
    ]


def test_multi_source_shortest_paths_with_more_than_64_sources(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr(multi_source, "LAYERS_PER_FOLD", 2)
    monkeypatch.setattr(multi_source, "SOURCES_PER_PASS", 70)
    pairs = messy_graph(11, accounts=80, edges=100)
    sources = [*range(-2, 70), 9999, LEAST_ID]
    expected = Counter(
        (source, direction, id_, dist)
        for direction, directed_pairs in (
            ("out", pairs),
            ("in", brute_force.reverse(pairs)),
        )
        for source in sources
        for id_, dist in brute_force.distances(directed_pairs, source).items()
    )
    edges = edge_table(spark, pairs)
    sources_df = id_table(spark, sources * 2)
    assert (
        collect_rows(
            multi_source.multi_source_shortest_paths(
                edges, sources_df, both_directions=True
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("pairs", "sources"),
    [
        (messy_graph(12), [1, 602, 9999]),
        (chain_edges([LEAST_ID, *range(6)]), [4]),
        (CLEAN_GRAPH, [99]),
        ([(3, 3)], [1]),
    ],
)
def test_diameter_estimate_is_valid_distance_and_at_least_source_eccentricity(
    spark, pairs, sources
):
    [(src, dst, dist)] = multi_source.estimate_diameter(
        edge_table(spark, pairs), id_table(spark, sources)
    ).collect()
    assert {src, dst} <= brute_force.accounts(pairs)
    assert brute_force.distances(pairs, src)[dst] == dist
    for directed_pairs in (pairs, brute_force.reverse(pairs)):
        assert all(
            max(brute_force.distances(directed_pairs, source).values()) <= dist
            for source in sources
        )


def test_traversal_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    input_path = write_text(tmp_path / "in", edge_lines([*CLEAN_GRAPH, (4, 0), (4, 0)]))
    output_path = f"{tmp_path}/out"
    hop_calls = count_calls(monkeypatch, jobs, "next_hop", fail_at=3)
    with pytest.raises(Interrupted):
        jobs.traverse(spark, input_path, output_path)
    jobs.traverse(spark, input_path, output_path)
    assert len(hop_calls) == 5
    expected = [
        "0,V,3",
        "1,V,2,2,3",
        "2,V,0,3",
        "3,V,1,1,4",
        "4,V,2,0,0,5",
        "5,V,3",
        "6,U,10000,1,7",
        "7,U,10000",
    ]
    assert sorted(read_output_lines(output_path)) == expected


@pytest.mark.parametrize("pattern", ["", "/*.csv"])
def test_traversal_restarts_and_overwrites_output_when_input_changes(
    spark, tmp_path, pattern
):
    input_path = write_text(tmp_path / "in", ["2,3"]) + pattern
    output_path = f"{tmp_path}/out"
    jobs.traverse(spark, input_path, output_path)
    (tmp_path / "in" / "more.csv").write_text("3,4\n")
    jobs.traverse(spark, input_path, output_path)
    assert sorted(read_output_lines(output_path)) == ["2,V,0,3", "3,V,1,4", "4,V,2"]
    jobs.traverse(spark, input_path, output_path, source=3)
    assert sorted(read_output_lines(output_path)) == ["2,U,10000,3", "3,V,0,4", "4,V,1"]


def test_interrupted_traversal_is_not_resumed_when_glob_matches_new_files(
    spark, tmp_path, monkeypatch
):
    input_glob = write_text(tmp_path / "in", ["2,3"]) + "/*.csv"
    output_path = f"{tmp_path}/out"
    count_calls(monkeypatch, jobs, "next_hop", fail_at=2)
    with pytest.raises(Interrupted):
        jobs.traverse(spark, input_glob, output_path)
    (tmp_path / "in" / "more.csv").write_text("2,4\n")
    assert collect_dict(
        jobs.traverse(spark, input_glob, output_path).select("id", "dist")
    ) == {2: 0, 3: 1, 4: 1}


def test_completed_traversal_is_recomputed_on_rerun(spark, tmp_path, monkeypatch):
    input_path = write_text(tmp_path / "in", ["2,3"])
    hop_calls = count_calls(monkeypatch, jobs, "next_hop")
    for _ in range(2):
        jobs.traverse(spark, input_path, f"{tmp_path}/out")
    assert len(hop_calls) == 4


def test_traversal_splits_long_adjacency_list_only_in_written_output(
    spark, tmp_path, large_scale_plans
):
    neighbors = range(3, 100)
    state = jobs.traverse(
        spark,
        write_text(tmp_path / "in", [f"2,{id_}" for id_ in neighbors]),
        f"{tmp_path}/out",
    )
    assert collect_dict(state)[2] == ("V", 0, ",".join(map(str, neighbors)))
    chunks = [
        line.split(",")[3:]
        for line in read_output_lines(tmp_path / "out")
        if line.startswith("2,V,0,")
    ]
    assert len(chunks) > 1
    assert sorted(int(id_) for chunk in chunks for id_ in chunk) == list(neighbors)


def test_large_distances_match_in_written_and_returned_state(spark, tmp_path):
    lines = ["1,A,10000,2", "3,V,2147483646,4", "4,U,10000,5"]
    state = jobs.resume_traversal(
        spark, write_text(tmp_path / "in", lines), f"{tmp_path}/out"
    )
    assert collect_dict(state.drop("status")) == {
        1: 10000,
        2: 10001,
        3: 2**31 - 2,
        4: 2**31 - 1,
        5: 2**31 - 1,
    }
    written_rows = {
        tuple(line.split(",")[:3]) for line in read_output_lines(tmp_path / "out")
    }
    assert written_rows == {tuple(map(str, row)) for row in state.collect()}


def test_traversal_from_sampled_sources(spark, tmp_path):
    pairs = brute_force.drop_null_pairs(messy_graph(16))
    input_path = write_text(tmp_path / "in", edge_lines(pairs))
    output_paths = [f"{tmp_path}/{name}" for name in ("sources", "lists", "distances")]
    actual = collect_dict(jobs.traverse_from_sample(spark, input_path, *output_paths))
    sample_counts = Counter(map(int, read_output_lines(output_paths[0])))
    assert sample_counts.total() == 20
    assert len(read_output_lines(output_paths[1])) == len(brute_force.accounts(pairs))
    degrees = Counter(src for src, _ in pairs)
    dists_by_source = {id_: brute_force.distances(pairs, id_) for id_ in sample_counts}
    assert actual == {
        id_: (
            sample_counts[id_],
            degrees[id_],
            len(dists),
            max(dists.values()),
            sum(dists.values()),
        )
        for id_, dists in dists_by_source.items()
    }
    expected_lines = [
        f"{source},{id_},{dist}"
        for source, dists in dists_by_source.items()
        for id_, dist in dists.items()
    ]
    assert sorted(read_output_lines(output_paths[2])) == sorted(expected_lines)


def test_resume_from_completed_state_is_idempotent(spark, tmp_path):
    lines = [
        "1,A,5,2",
        "2,V,50,3",
        "2,U,10000,4",
        "1,V,7",
        "8,U,0,1",
        "20,A,9999,21",
        "21,U,10000,22",
        "22,U,10000,23",
    ]
    first_result = jobs.resume_traversal(
        spark, write_text(tmp_path / "in", lines), f"{tmp_path}/first"
    )
    distances = {1: 5, 2: 6, 3: 7, 4: 7, 20: 9999, 21: 10000, 22: 10001, 23: 10002}
    expected = {id_: ("V", dist) for id_, dist in distances.items()} | {8: ("U", 10000)}
    assert collect_dict(first_result) == expected
    assert collect_rows(
        jobs.resume_traversal(spark, f"{tmp_path}/first", f"{tmp_path}/second")
    ) == collect_rows(first_result)
    assert sorted(read_output_lines(tmp_path / "second")) == sorted(
        read_output_lines(tmp_path / "first")
    )


def test_resume_splits_long_adjacency_list_across_lines(spark, tmp_path):
    neighbors = [*range(2, 1500), *[7] * 1500]
    state_path = write_text(
        tmp_path / "in", ["1,A,0," + ",".join(map(str, neighbors)), "7,U,10000,-1"]
    )
    with settings.session_options(spark, {settings.ROWS_PER_KEY: "100"}):
        first_result = jobs.resume_traversal(spark, state_path, f"{tmp_path}/first")
    chunks = [
        line.split(",")[3:]
        for line in read_output_lines(tmp_path / "first")
        if line.startswith("1,V,0,")
    ]
    assert max(map(len, chunks)) < len(neighbors) / 5
    assert Counter(int(id_) for chunk in chunks for id_ in chunk) == Counter(neighbors)
    assert collect_dict(first_result) == dict.fromkeys(neighbors, ("V", 1)) | {
        1: ("V", 0),
        -1: ("V", 2),
    }
    assert collect_rows(
        jobs.resume_traversal(spark, f"{tmp_path}/first", f"{tmp_path}/second")
    ) == collect_rows(first_result)
