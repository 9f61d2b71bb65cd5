"""Tests for curriculum scheduling, which mixes sources using time-varying weights."""

import numpy as np
import pytest

from followgraph.llm.curriculum import (
    assign_by_name,
    assign_round_robin,
    schedule_documents,
    training_order,
)
from tests.builders import collect_rows
from tests.llm import brute_force
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    document_table,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def test_sources_meet_capped_and_redistributed_targets(spark, either_plan):
    doc_counts = {"B": 5, "a": 200, "b": 30, "é": 70, None: 120}
    rows = [
        (id_, prose(id_, 1 + id_ % 23), source)
        for source, count in doc_counts.items()
        for id_ in range(count)
    ]
    options = {
        "schedule": assign_round_robin((3,), (0, 2), (2, 2)),
        "budget": 1.5,
        "max_epochs": 2,
    }
    scheduled_rows = schedule_documents(
        document_table(spark, rows), **options
    ).collect()
    rows_by_source = brute_force.group_by_column(scheduled_rows, "source")
    sizes = {
        source: sum(len(row.text.split()) for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = brute_force.source_targets(
        sizes, dict(zip(doc_counts, (3, 1, 2, 3, 1), strict=True)), 1.5, 2
    )
    for source, source_rows in rows_by_source.items():
        assert [*{(row.source_size, row.target) for row in source_rows}] == [
            (sizes[source], pytest.approx(targets[source]))
        ]
        assert sum(
            row.size * len(row.positions) for row in source_rows
        ) == pytest.approx(targets[source], abs=23 / 2)
        assert np.ptp([len(row.positions) for row in source_rows]) <= 1


def test_training_order_follows_weight_schedules(spark):
    schedules = {"early": (4, 0), "late": (0, 0, 6, 6), "steady": (1, 1)}
    documents = document_table(
        spark,
        [
            (id_, "a b", source)
            for source in [*schedules, "unused"]
            for id_ in range(400)
        ],
    )
    ordered_rows = training_order(
        schedule_documents(documents, assign_by_name(schedules), max_epochs=3)
    ).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert (
        len({(row.source, row.doc_id, row.epoch) for row in ordered_rows})
        == len(ordered_rows)
        == pytest.approx(1600, abs=2)
    )
    times = np.arange(0.5, 6000) / 6000
    weights = {
        source: np.interp(times, np.linspace(0, 1, len(schedule)), schedule)
        for source, schedule in schedules.items()
    }
    for source, source_weights in weights.items():
        for cutoff in (0.1, 0.3, 0.5, 0.8, 1):
            expected = (
                1600
                * source_weights[times < cutoff].sum()
                / sum(weights.values()).sum()
            )
            assert sum(
                row.source == source and row.position < cutoff for row in ordered_rows
            ) == pytest.approx(expected, abs=0.6)


def test_training_order_is_deterministic_across_partitionings(spark):
    rows = [(id_, prose(id_, 5), "abc"[id_ % 3]) for id_ in range(90)]
    input_dfs = document_table(spark, rows), document_table(
        spark, rows[::-1]
    ).repartition(7)
    first, second = (
        collect_rows(
            training_order(
                schedule_documents(df, assign_round_robin((1, 2)), budget=0.5)
            )
        )
        for df in input_dfs
    )
    assert first == second


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        assign_round_robin((1, -1))


def test_handles_edge_case_rows(spark):
    documents = with_conflicting_columns(
        document_table(spark, [*edge_case_rows(), (1, "", "wordless")])
    )
    scheduled_df = schedule_documents(
        documents, assign_round_robin((1,)), budget=9, max_epochs=2
    )
    rows = scheduled_df.collect()
    assert len(rows) == len(edge_case_rows()) + 1
    for row in rows:
        assert row.size == len(brute_force.words(row.text))
        assert (row.target, len(row.positions)) == (
            2 * row.source_size,
            2 * (row.size > 0),
        )
    assert_conflicting_columns_preserved(training_order(scheduled_df).collect())
