"""Shuffle cost of reading the follow period table."""

from followgraph.jobs.periods import FollowPeriodTable
from tests.builders import event, event_table
from tests.measures import shuffled


def test_unchanged_periods_are_read_without_shuffle(spark, tmp_path, in_blocks):
    table = FollowPeriodTable(spark, str(tmp_path))
    table.create(spark.range(50_000).selectExpr("id AS src", "id + 1 AS dst"))
    table.apply(
        event_table(
            spark, [event(id_, id_, id_ + 1, 1, "unfollow") for id_ in range(300)]
        )
    )
    with shuffled(spark) as shuffle_metrics:
        assert table.read().selectExpr("count(1)", "count(valid_to)").first() == (
            50_000,
            300,
        )
    assert shuffle_metrics.bytes < 100_000
