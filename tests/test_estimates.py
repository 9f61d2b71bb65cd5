"""Tests that approximate algorithms stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

import pytest

from followgraph.operators import reach, sketches
from followgraph.sources.sinks import write_table
from tests import brute_force
from tests.builders import (
    NULL_ROWS,
    edge_table,
    collect_dict,
    messy_graph,
    point_table,
    collect_rows,
)


@pytest.fixture(scope="module")
def lopsided_graph():
    """A sparse, skewed graph: one hub follows a third of all accounts, giving the few near it much higher reach."""
    rng = random.Random(1)
    pairs = [
        (src, rng.randrange(2400))
        for src in range(2400)
        for _ in range(rng.choice([0, 1, 2, 3]))
    ]
    return pairs + [(5, dst) for dst in range(0, 2400, 3)] + messy_graph(1)


def test_sketches_have_bounded_size_and_merge_without_edges(spark, tmp_path):
    first_batch = [(src, 7) for src in range(30_000)] + messy_graph(1)
    second_batch = [(src, 7) for src in range(20_000, 50_000)] + messy_graph(2)
    sketch_dfs = [
        write_table(
            sketches.follower_sketches(edge_table(spark, pairs)), f"{tmp_path}/{name}"
        )
        for name, pairs in (("first", first_batch), ("second", second_batch))
    ]
    assert max(len(row.sketch) for row in sketch_dfs[0].collect()) < 2**12 + 100
    exact = Counter(
        dst for _, dst in set(brute_force.drop_null_pairs(first_batch + second_batch))
    )
    assert collect_dict(
        sketches.combine_follower_sketches(sketch_dfs[0].union(sketch_dfs[1]))
    ) == pytest.approx(exact, rel=0.05)


@pytest.mark.parametrize("count", [1, 7, 60_000])
def test_quantiles_are_input_values_within_rank_tolerance(spark, count):
    rng = random.Random(count)
    values = [
        rng.choice([0.0, -1.0, rng.paretovariate(1), rng.paretovariate(1)])
        for _ in range(count)
    ]
    quantiles = collect_dict(
        sketches.value_quantiles(point_table(spark, [*values, None]))
    )
    assert sorted(quantiles) == list(sketches.DEFAULT_PERMILLES)
    values.sort()
    for permille, value in quantiles.items():
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = count / 5000 + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance


def test_finds_heavy_hitters_among_low_degree_accounts(spark):
    pairs = [(1, dst) for dst in range(100, 140)] + [
        (src, src + 1) for src in range(100, 1960)
    ]
    pairs += [(src, 2) for src in range(200, 239)] + [(3, 3)] * 61 + NULL_ROWS * 50
    heavy_hitters_df = sketches.find_heavy_hitters(edge_table(spark, pairs), one_in=50)
    assert collect_rows(heavy_hitters_df) == Counter(
        [("src", 1, 40), ("src", 3, 61), ("dst", 3, 61)]
    )


def test_approximate_reach_is_accurate_and_deterministic(
    spark, either_plan, lopsided_graph
):
    adjacency = brute_force.followees(lopsided_graph)
    ids = brute_force.accounts(brute_force.simple_edges(lopsided_graph))
    exact = {id_: len(brute_force.search(adjacency, id_, 3)) for id_ in ids}
    estimates = collect_dict(reach.approximate_reach(edge_table(spark, lopsided_graph)))
    assert estimates == pytest.approx(exact, rel=0.1)
    assert (
        collect_dict(
            reach.approximate_reach(
                edge_table(spark, lopsided_graph[::-1] * 2).repartition(3)
            )
        )
        == estimates
    )


def exact_hop_plot(pairs):
    adjacency = brute_force.followees(pairs)
    distance_counts = Counter()
    for id_ in brute_force.accounts(brute_force.simple_edges(pairs)):
        distance_counts.update(brute_force.search(adjacency, id_, 10).values())
    return dict(
        list(enumerate(accumulate(distance_counts[hops] for hops in range(11))))[1:]
    )


def test_hop_plot_is_within_tolerance(spark, lopsided_graph):
    hop_plot = collect_dict(
        reach.approximate_hop_plot(edge_table(spark, lopsided_graph), sample_size=300)
    )
    assert hop_plot == pytest.approx(exact_hop_plot(lopsided_graph), rel=0.05)


def test_hop_plot_is_exact_for_small_graph(spark, large_scale_plans):
    assert collect_dict(
        reach.approximate_hop_plot(edge_table(spark, messy_graph(2)))
    ) == exact_hop_plot(messy_graph(2))
