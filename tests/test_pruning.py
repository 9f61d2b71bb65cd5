"""Tests that iterative algorithms prune the graph without changing their results."""

import random

import pytest

from followgraph.jobs.traversal import traverse
from followgraph.operators import brokers, components, multi_source, traversal
from followgraph.plans import propagation, pruning, settings
from followgraph.plans.propagation import CachedGraph
from followgraph.sources.tables import create_local_df
from tests import brute_force
from tests.builders import (
    chain_edges,
    edge_lines,
    edge_table,
    id_table,
    collect_dict,
    messy_graph,
    write_text,
)
from tests.failures import count_calls
from tests.measures import record_results

# A dense core that account 1 reaches in two hops, with a long chain attached as a tail.
CORE = [
    (src, dst) for src in range(60) for dst in random.Random(src).sample(range(60), 30)
]
TAIL = chain_edges([1, *range(700, 716)])
DISTANCES = brute_force.distances(CORE + TAIL, 1)


@pytest.fixture(autouse=True)
def frequent_looks(monkeypatch):
    monkeypatch.setattr(pruning, "SCANS_PER_LOOK", 0)


@pytest.fixture
def core_scans(spark, monkeypatch):
    """Yield a function that returns the total rows scanned so far as a multiple of the core's edge count."""
    gather_calls = count_calls(monkeypatch, CachedGraph, "gather")
    # This limit makes a graph's estimated row count exact.
    with settings.session_options(spark, {settings.ROWS_PER_KEY: "50"}):
        yield lambda: sum(graph.estimated_rows for graph, *_ in gather_calls) / len(
            CORE
        )


def test_long_search_continues_on_pruned_graph(spark, either_plan, monkeypatch):
    gather_calls = count_calls(monkeypatch, CachedGraph, "gather")
    pairs = messy_graph(15) + chain_edges([2, *range(700, 716), 7])
    start_dists = {1: 0, 706: 40, 712: 11, 9999: 3}
    candidate_dists = [
        (id_, start_dists[src] + hops)
        for src in start_dists
        for id_, hops in brute_force.distances(pairs, src).items()
    ]
    with settings.session_options(
        spark, {settings.ROWS_PER_KEY: str(min(100, settings.max_rows_per_key(spark)))}
    ):
        distances_df = traversal.distances(
            edge_table(spark, pairs),
            create_local_df(spark, start_dists.items(), "id bigint, dist int"),
        )
    assert collect_dict(distances_df) == dict(sorted(candidate_dists, reverse=True))
    assert gather_calls[-1][0].estimated_rows < len(pairs) / 5


def test_long_search_skips_pruning_when_few_edges_would_be_removed(
    spark, monkeypatch, core_scans
):
    cache_calls = count_calls(monkeypatch, pruning, "cached_graph")
    edges = edge_table(spark, messy_graph(15) + chain_edges(range(700, 710)))
    assert collect_dict(
        traversal.distances(edges, traversal.single_source_starts(spark, 700))
    ) == {700 + n: n for n in range(10)}
    assert not cache_calls


@pytest.mark.parametrize(
    "search", [traversal.shortest_path_routes, brokers.route_brokers]
)
def test_single_source_search_prunes_core(spark, core_scans, search):
    assert (
        collect_dict(search(edge_table(spark, CORE + TAIL), 1).select("id", "dist"))
        == DISTANCES
    )
    assert core_scans() < 7


def test_multi_source_search_prunes_core(spark, core_scans):
    distances_df = multi_source.multi_source_shortest_paths(
        edge_table(spark, CORE + TAIL), id_table(spark, [1, 2, 715])
    )
    for source in (1, 2, 715):
        expected = brute_force.distances(CORE + TAIL, source)
        assert (
            collect_dict(distances_df.where(f"source = {source}").select("id", "dist"))
            == expected
        )
    assert core_scans() < 5


def test_strongly_connected_components_prunes_core(spark, core_scans):
    actual = collect_dict(
        components.strongly_connected_components(
            edge_table(spark, [*CORE, *TAIL, (715, 2), (3, 900)])
        )
    )
    assert actual == dict.fromkeys(DISTANCES, (0, len(DISTANCES), False)) | {
        900: (900, 1, True)
    }
    # The edges are cached in both directions.
    assert core_scans() < 2 * 5


def test_k_core_prunes_removed_accounts(spark, core_scans):
    star = [(1, leaf) for leaf in range(1000, 1000 + len(CORE))]
    ring = chain_edges([1, 2, 3, 1])
    assert collect_dict(
        components.k_core(edge_table(spark, star + ring + TAIL), k=2)
    ) == {1: 2, 2: 2, 3: 2}
    assert core_scans() < 2 * 5


def test_traversal_job_prunes_core_and_writes_each_account_once(
    spark, tmp_path, core_scans
):
    state = traverse(
        spark,
        write_text(tmp_path / "in", edge_lines(CORE + TAIL)),
        f"{tmp_path}/out",
        source=1,
    )
    assert collect_dict(state.select("id", "dist")) == DISTANCES
    assert core_scans() < 5
    [hop_path] = tmp_path.glob("out.progress/*/v00000010/*")
    assert spark.read.parquet(str(hop_path)).collect() == [(709, 10)]


def test_traversal_job_checkpoints_full_state_only_periodically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pruning, "SCANS_PER_LOOK", 10**9)
    checkpoints = record_results(monkeypatch, propagation, "checkpoint")
    star = [(1, leaf) for leaf in range(1000, 1100)]
    input_path = write_text(
        tmp_path / "in", edge_lines(star + chain_edges([1, *range(700, 709)]))
    )
    traverse(spark, input_path, f"{tmp_path}/out", source=1)
    assert [state.rows for state in checkpoints] == [
        1,
        101,
        1,
        1,
        105,
        1,
        1,
        1,
        109,
        1,
        0,
    ]
