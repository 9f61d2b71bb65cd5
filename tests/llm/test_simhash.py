"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict

import pytest

from followgraph.functions.bits import bit_mask
from followgraph.llm.covering import replicate_to_anchors, find_spanning_edges
from followgraph.llm.simhash import drop_near_duplicates, near_duplicate_groups
from followgraph.sources.tables import create_local_df
from tests import brute_force as graphs
from tests.builders import collect_rows
from tests.llm import brute_force
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    document_table,
    replace_words,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def fingerprint_table(spark, fingerprints):
    return create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )


def assert_links_are_complete(spark, fingerprints, max_distance):
    edges = find_spanning_edges(
        fingerprint_table(spark, fingerprints), max_distance
    ).collect()
    neighbors = graphs.followees(graphs.undirected(edges))
    for group in brute_force.hamming_groups(fingerprints, max_distance):
        assert graphs.search(neighbors, min(group)).keys() == group
    return edges


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
def test_connected_components_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    centers = [rng.getrandbits(64) - 2**63 for _ in range(400)]
    perturbed = [
        center ^ bit_mask(rng.sample(range(64), max_distance + rng.choice([0, 0, 1])))
        for center in centers
    ]
    assert_links_are_complete(spark, {0, -1, *centers, *perturbed}, max_distance)


def test_splitting_skewed_anchor_preserves_connectivity(spark, large_scale_plans):
    rng = random.Random(1)
    assert_links_are_complete(
        spark, {bit_mask(rng.sample(range(28, 64), 4)) for _ in range(60)}, 4
    )


def test_dense_group_produces_few_edges(spark):
    assert (
        len(assert_links_are_complete(spark, {i << 40 for i in range(512)}, 4))
        < 512 * 20
    )


def test_replicates_fingerprint_to_every_anchor_within_radius_plus_threshold(spark):
    home_anchors_df, replicas_df = replicate_to_anchors(
        fingerprint_table(spark, [0]), 4
    )
    assert sorted(row.anchor for row in home_anchors_df.collect()) == [0, 2**31]
    # The Hamming code of length 31 has 155 codewords of weight 3, and none of weight 1 or 2.
    weights = Counter(
        (row.anchor >> 31, (row.anchor % 2**31).bit_count())
        for row in replicas_df.collect()
    )
    assert weights == {(0, 0): 1, (0, 3): 155, (1, 0): 1}


def corpus():
    texts = [
        replace_words(prose(seed, 3000), interval)
        for seed in range(4)
        for interval in (9999, 1400, 700, 5)
    ]
    texts += [
        "One two",
        "ONE\ttwo\n",
        "É",
        "é",
        "a\xa0b",
        "a b c d e",
        "a b c d a b c d a b c d",
        prose("nameless"),
    ]
    return [*enumerate(texts), *edge_case_rows(), (None, prose("alone"))]


def expected_groups(rows):
    ids_by_fingerprint = defaultdict(list)
    for id_, text, *_ in rows:
        ids_by_fingerprint[
            (brute_force.simhash(text) + 2**63) % 2**64 - 2**63
        ].append(id_)
    for group in brute_force.hamming_groups(ids_by_fingerprint, 4):
        members = [
            (id_, fingerprint)
            for fingerprint in group
            for id_ in ids_by_fingerprint[fingerprint]
        ]
        yield min((id_ for id_, _ in members if id_ is not None), default=None), members


def test_groups_match_brute_force(spark, either_plan):
    actual = collect_rows(
        near_duplicate_groups(with_conflicting_columns(document_table(spark, corpus())))
    )
    assert actual == Counter(
        (*member, min_id)
        for min_id, members in expected_groups(corpus())
        for member in members
    )
    assert len({row[1] for row in actual}) > len({row[2] for row in actual}) + 3


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    actual = drop_near_duplicates(
        with_conflicting_columns(document_table(spark, corpus()))
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        min_id for min_id, _ in expected_groups(corpus())
    )
    assert_conflicting_columns_preserved(actual)
