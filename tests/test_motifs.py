"""Tests for two-hop paths and triangles."""

import math
import random
from collections import Counter

import pytest

from followgraph.operators import triangles
from followgraph.plans.snapshot import store
from followgraph.queries.inputs import read_stored_edges
from tests import brute_force
from tests.builders import CLEAN_GRAPH, edge_table, messy_graph, collect_rows
from tests.measures import shuffled

# Each case is (edges, path count, open path count, triangle count per rule).
CASES = {
    "clean": (CLEAN_GRAPH, 10, 8, [1, 1, 1]),
    "repeats": ([(1, 2)] * 4 + [(2, 3), (3, 1)], 9, 3, [1, 2, 3]),
    "self_loop": ([(1, 1), (1, 2), (2, 1)], 5, 2, [0, 0, 1]),
    "both_directions": (
        [(1, 2), (2, 3), (3, 1), (2, 1), (3, 2), (1, 3)],
        12,
        6,
        [2, 2, 2],
    ),
    "no_cycle": ([(1, 2), (2, 3), (1, 3)], 1, 1, [0, 0, 0]),
}


@pytest.mark.parametrize("strategy", triangles.STRATEGIES)
def test_every_strategy_matches_brute_force(spark, strategy):
    pairs = messy_graph(6)
    edges = edge_table(spark, pairs)
    edge_counts = Counter(pairs)
    walks = brute_force.two_hop_paths(pairs)
    assert collect_rows(triangles.list_triangles(edges, strategy)) == Counter(
        brute_force.triangles(pairs)
    )
    closing_edge_count = sum(edge_counts[c, a] for a, _, c in set(walks) if a != c)
    assert (
        triangles.count_closed_walks(edges, "closing_edges", strategy).first().walks
        == closing_edge_count
    )
    closed_path_count = sum((c, a) in edge_counts for a, _, c in walks)
    assert (
        triangles.count_closed_walks(edges, "closed_paths", strategy).first().walks
        == closed_path_count
    )


def test_paths_through_hub_are_not_materialized(spark):
    """The hub lies on ten billion two-hop paths."""
    hub_edges = spark.range(1, 100_001).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (src, dst)"
    )
    assert triangles.list_triangles(
        hub_edges.union(edge_table(spark, [(8, 3)]))
    ).collect() == [(0, 8, 3)]


@pytest.mark.parametrize("arguments", [{"rule": "other"}, {"strategy": "other"}])
def test_rejects_unknown_rule_or_strategy(spark, arguments):
    with pytest.raises(ValueError, match="must be one of"):
        triangles.count_triangles(edge_table(spark, CLEAN_GRAPH), **arguments)


def test_estimate_is_accurate_and_deterministic_when_one_edge_closes_many_triangles(
    spark,
):
    rng = random.Random(7)
    pairs = [
        (rng.randrange(100), rng.randrange(100)) for _ in range(3000)
    ] + messy_graph(7)
    pairs += [edge for id_ in range(1000, 4000) for edge in ((5, id_), (id_, 7))]
    exact = len(brute_force.triangles(pairs))
    estimate = (
        triangles.estimate_triangle_count(edge_table(spark, pairs)).first().triangles
    )
    assert abs(estimate - exact) <= 6 * math.sqrt(exact)
    assert (
        triangles.estimate_triangle_count(edge_table(spark, pairs[::-1]))
        .first()
        .triangles
        == estimate
    )


def test_estimate_increases_sample_size_when_too_few_triangles_are_found(
    spark, monkeypatch
):
    monkeypatch.setattr(triangles, "FIRST_SAMPLE_EDGES", 2000)
    disjoint_triangles = spark.range(900).selectExpr(
        "id AS src", "id - id % 3 + (id + 1) % 3 AS dst"
    )
    long_chain = spark.range(1000, 200_000).selectExpr("id", "id + 1")
    assert triangles.estimate_triangle_count(
        disjoint_triangles.union(long_chain)
    ).first().triangles == pytest.approx(300, abs=99)


def test_estimate_shuffles_less_than_exact_count(spark, data_root):
    edges = read_stored_edges(spark, f"{data_root}/sf0.1")
    with shuffled(spark) as exact_metrics:
        exact = triangles.count_triangles(edges).first().triangles
    with shuffled(spark) as estimate_metrics:
        estimate = triangles.estimate_triangle_count(edges).first().triangles
    assert estimate == pytest.approx(exact, rel=0.05)
    assert estimate_metrics.bytes < exact_metrics.bytes / 3
