"""Tests for pairwise distance queries against a persisted index."""

import math
from itertools import product

import pytest

from followgraph.cli import main
from followgraph.jobs.distance_index import DistanceIndex
from followgraph.queries import distances, inputs
from tests import brute_force
from tests.builders import NULL_ROWS, chain_edges, edge_table, collect_dict, messy_graph


def check_distance_errors(estimates, pairs, exact_hops=3):
    """Assert exact results for pairs that are unreachable or within ``exact_hops``; return the others' signed errors."""
    adjacency = brute_force.followees(pairs)
    exact = {
        src: brute_force.search(adjacency, src) for src in {src for src, _ in estimates}
    }
    errors = []
    for (src, dst), dist in estimates.items():
        if exact[src].get(dst, 0) <= exact_hops:
            assert dist == exact[src].get(dst), (src, dst)
        else:
            errors.append((dist or math.inf) - exact[src][dst])
    return errors


@pytest.mark.parametrize("landmarks", [0, 2])
def test_short_distances_are_exact_and_long_distances_are_upper_bounds(
    spark, tmp_path, request, landmarks
):
    pairs = messy_graph(2, edges=40) + chain_edges(range(700, 706))
    DistanceIndex(spark, f"{tmp_path}/index").build(edge_table(spark, pairs), landmarks)
    query_pairs = list(product([*brute_force.accounts(pairs), 999], repeat=2))
    if landmarks:
        request.getfixturevalue("large_scale_plans")
    estimates = collect_dict(
        DistanceIndex(spark, f"{tmp_path}/index")
        .distances(edge_table(spark, query_pairs * 2 + NULL_ROWS))
        .selectExpr("(src, dst)", "dist")
    )
    assert estimates.keys() == set(query_pairs)
    assert min(check_distance_errors(estimates, pairs)) >= 0


def test_index_is_reusable_and_never_overwritten(spark, tmp_path):
    edge_path, index_path, query_path = (str(tmp_path / name) for name in "abc")
    edge_table(spark, chain_edges(range(7))).write.parquet(edge_path)
    edge_table(spark, [(0, 6), (2, 6), (6, 0)]).write.parquet(query_path)
    assert [
        main(["index-distances", edge_path, index_path, "--landmarks", "1"])
        for _ in range(2)
    ] == [0, 1]
    for hops, expected_dist in ((1, None), (4, 4)):
        assert (
            main(
                [
                    "pair-distances",
                    index_path,
                    query_path,
                    f"{tmp_path}/{hops}",
                    "--exact-hops",
                    str(hops),
                ]
            )
            == 0
        )
        assert collect_dict(spark.read.parquet(f"{tmp_path}/{hops}").drop("dst")) == {
            0: 6,
            2: expected_dist,
            6: None,
        }


def test_most_long_distances_in_sample_graph_are_within_tolerance(spark, data_root):
    estimates = collect_dict(
        distances.pair_distances_job(spark, f"{data_root}/sf0.01").selectExpr(
            "(src, dst)", "dist"
        )
    )
    sampled_estimates = {
        pair: dist for pair, dist in estimates.items() if pair[0] % 20 == 0
    }
    errors = check_distance_errors(
        sampled_estimates,
        inputs.read_stored_edges(spark, f"{data_root}/sf0.01").collect(),
    )
    assert min(errors) >= 0
    assert sum(error <= 2 for error in errors) >= 0.8 * len(errors) > 0
