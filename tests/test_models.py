"""Tests for ML models against optimal solutions, known synthetic structure or held-out data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from followgraph.learning import choose_k, follow_back, segments
from followgraph.operators.events import is_follow
from followgraph.plans import settings
from tests import brute_force
from tests.builders import (
    SMALL_BROADCASTS,
    START,
    edge_table,
    event,
    event_table,
    collect_dict,
    messy_events,
    messy_graph,
    point_table,
    ring_graph,
)
from tests.measures import record_results, explicit_partition_counts


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def circles():
    """Twenty communities of twenty accounts, with some cross-community edges and a hub that every member follows."""
    rng = random.Random(1)
    pairs = [
        (id_, id_ - id_ % 20 + rng.randrange(20))
        for id_ in range(1000, 1400)
        for _ in range(5)
    ]
    pairs += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    return pairs + [(id_, 7) for id_ in range(1000, 1400)] + messy_graph(1)


def min_squared_error(values, k):
    distinct_values = sorted(set(values))
    splits = (
        [-np.inf, *cut_points, np.inf]
        for cut_points in combinations(distinct_values[:-1], k - 1)
    )
    return min(
        sum(
            brute_force.squared_error([v for v in values if low < v <= high])
            for low, high in pairwise(boundaries)
        )
        for boundaries in splits
    )


def reciprocated_follow_ids(follows):
    times_by_edge = defaultdict(list)
    for row in follows:
        times_by_edge[row.src, row.dst].append(row.event_time)
    return {
        row.event_id
        for row in follows
        if any(
            timedelta(0) < time - row.event_time <= timedelta(days=1)
            for time in times_by_edge[row.dst, row.src]
        )
    }


def test_best_clusterings_are_optimal(spark):
    values = [1] * 30 + [2] * 9 + [3, 3, 5, 9, 10, 40, 41, 300, 10**9, 10**9 + 1]
    clusters = choose_k.find_best_clusterings(
        point_table(spark, values), [2, 4, 8, 11, 12]
    ).collect()
    assert Counter(row.k for row in clusters) == {2: 2, 4: 4, 8: 8, 11: 11}
    for row in clusters:
        members = [value for value in values if row.low <= value <= row.high]
        assert row[4:] == pytest.approx(
            (len(members), np.mean(members), brute_force.squared_error(members))
        )
    for k in (2, 4, 8):
        assert sum(row.sse for row in clusters if row.k == k) == pytest.approx(
            min_squared_error(values, k)
        )


def min_squared_errors_by_k(values, max_k):
    """Return the minimum SSE for each k up to ``max_k``, using dynamic programming over the distinct integer values."""
    distinct_values, weights = np.array(sorted(Counter(values).items()), dtype=object).T
    prefix_counts, prefix_sums, prefix_squares = (
        np.append(0, np.cumsum(weights * distinct_values**power)) for power in range(3)
    )
    min_sse = np.full((max_k + 1, len(prefix_counts)), np.inf)
    min_sse[0, 0] = 0
    for end in range(1, len(prefix_counts)):
        size, total, sum_squares = (
            prefix[end] - prefix[:end]
            for prefix in (prefix_counts, prefix_sums, prefix_squares)
        )
        min_sse[1:, end] = (
            min_sse[:-1, :end] + ((sum_squares * size - total**2) / size).astype(float)
        ).min(axis=1)
    return min_sse[:, -1]


@pytest.mark.parametrize(
    "values",
    [
        [*range(1, 1101), 10_000_000, 10_100_000],
        [int(1000 * random.Random(seed).paretovariate(0.5)) for seed in range(3000)],
        [
            int(random.Random(seed).paretovariate(0.9)) + seed % 2000
            for seed in range(6000)
        ],
    ],
    ids=["two_far_accounts", "very_heavy_tail", "crowd_and_tail"],
)
def test_best_clusterings_are_near_optimal_for_high_cardinality_input(spark, values):
    actual = collect_dict(
        choose_k.find_best_clusterings(point_table(spark, values))
        .groupBy("k")
        .sum("sse", "size")
    )
    min_sse = min_squared_errors_by_k(values, 8)
    assert actual == {
        k: (pytest.approx(min_sse[k], rel=0.01), len(values)) for k in range(2, 9)
    }


def test_segmentation_computes_degrees_with_bounded_partition_size(
    spark, monkeypatch, small_tasks
):
    degree_dfs = record_results(monkeypatch, segments, "account_degrees")
    segments_df = segments.account_segments(ring_graph(spark, 20_000))
    assert max(explicit_partition_counts(degree_dfs[0]), default=0) >= 25
    assert collect_dict(segments_df) == dict.fromkeys(range(20_000), (10, 10, 0, 0))


def test_small_input_gets_one_segment_per_distinct_feature_vector(spark):
    actual = collect_dict(
        segments.account_segments(
            edge_table(spark, [(1, 2), (1, 2), (3, 2), (4, 5), (5, 4), (6, 6)])
        )
    )
    assert sorted(actual) == [1, 2, 3, 4, 5]
    assert (actual[1], actual[4]) == (actual[3], actual[5])
    assert {row[-1] for row in actual.values()} == {0, 1, 2}


def test_follow_back_labels(spark, either_plan):
    follows = event_table(spark, messy_events(6)).where(is_follow()).distinct()
    labeled_rows = follow_back.label_follow_backs(follows).collect()
    assert {
        row.event_id for row in labeled_rows if row.returned
    } == reciprocated_follow_ids(labeled_rows)
    assert len(labeled_rows) == follows.count()


def test_history_is_filtered_to_event_pairs_for_large_event_log(spark, monkeypatch):
    edges = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    events = event_table(
        spark, [event(id_, id_ + 1 + id_ % 2, id_, 1) for id_ in range(200)]
    )
    snapshots = record_results(monkeypatch, follow_back, "store")
    with settings.session_options(spark, SMALL_BROADCASTS):
        actual = collect_dict(
            follow_back.build_follow_features(edges, events).select(
                "event_id", "already_followed_back"
            )
        )
    assert actual == {id_: 1 - id_ % 2 for id_ in range(200)}
    [history] = (
        snapshot for snapshot in snapshots if "back_since" in snapshot.frame.columns
    )
    assert history.rows < 1000


def test_future_events_do_not_leak_into_scores(spark):
    events = messy_events(7, count=400)
    edges = edge_table(spark, messy_graph(7))

    def compute_scores(cutoff_days):
        events_df = event_table(
            spark,
            [
                row
                for row in events
                if row[4] and row[4] <= START + timedelta(days=cutoff_days)
            ],
        )
        predictions_df = follow_back.predict_follow_backs(
            edges, events_df, START + timedelta(days=5)
        )
        return collect_dict(predictions_df.select("event_id", "score"))

    early_scores = compute_scores(6)
    all_scores = compute_scores(99)
    assert 0 < len(early_scores) < len(all_scores)
    assert early_scores == pytest.approx(
        {id_: all_scores[id_] for id_ in early_scores}, rel=1e-9
    )


def test_unseen_accounts_are_scored_without_training_data(spark):
    predictions_df = follow_back.predict_follow_backs(
        edge_table(spark, []), event_table(spark, [event(1, 8, 9, 0)]), START
    )
    assert predictions_df.collect() == [(1, 8, 9, 0.5)]
