"""Tests for connected components and k-cores against brute-force reference implementations."""

import random
from itertools import combinations

import pytest

from followgraph.operators import components
from tests import brute_force
from tests.builders import chain_edges, edge_table, collect_dict, messy_graph
from tests.failures import count_calls


def sparse_graph(seed):
    """Return the edges of a messy graph plus many small components: chains, cycles and linked cycles."""
    rng = random.Random(seed)
    random_edges = [
        (rng.randrange(1000, 1080), rng.randrange(1000, 1080)) for _ in range(70)
    ]
    cycles = [
        edge
        for start in range(2000, 2012, 3)
        for edge in chain_edges([start, start + 1, start + 2, start, start + 3])
    ]
    return messy_graph(seed) + random_edges + cycles + [(7, 2000)]


def test_weakly_connected_components(spark, either_plan):
    pairs = sparse_graph(1)
    members_by_id = {
        id_: brute_force.distances(brute_force.undirected(pairs), id_)
        for id_ in brute_force.accounts(pairs)
    }
    expected = {
        id_: (min(members), len(members)) for id_, members in members_by_id.items()
    }
    assert (
        collect_dict(components.weakly_connected_components(edge_table(spark, pairs)))
        == expected
    )


def test_long_chain_contracts_in_few_iterations(spark, monkeypatch):
    contraction_calls = count_calls(monkeypatch, components, "_choose_leaders")
    components_df = components.weakly_connected_components(
        edge_table(spark, chain_edges(range(3000)))
    )
    assert collect_dict(components_df) == dict.fromkeys(range(3000), (0, 3000))
    assert len(contraction_calls) < 25


def test_strongly_connected_components(spark, either_plan):
    pairs, expected = sparse_graph(2), {}
    for id_ in brute_force.accounts(pairs):
        reachable = brute_force.distances(pairs, id_).keys()
        members = (
            reachable & brute_force.distances(brute_force.reverse(pairs), id_).keys()
        )
        expected[id_] = (min(members), len(members), reachable == members)
    assert (
        collect_dict(components.strongly_connected_components(edge_table(spark, pairs)))
        == expected
    )


@pytest.mark.parametrize("k", [2, 5])
def test_k_core(spark, either_plan, k):
    pairs = (
        sparse_graph(3)
        + list(combinations(range(3000, 3006), 2))
        + list(combinations(range(4000, 4005), 2))
    )
    assert collect_dict(
        components.k_core(edge_table(spark, pairs), k)
    ) == brute_force.core(pairs, k)


def test_k_core_of_chain_is_empty(spark):
    assert components.k_core(edge_table(spark, chain_edges(range(5)))).isEmpty()
