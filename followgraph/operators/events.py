"""Operators on the follow/unfollow event log ``(event_id, src, dst, kind, event_time, logged_at)``.

The log has at-least-once delivery, and duplicates of an event are identical in all columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.functions.named import named_columns
from followgraph.functions.times import DAY_MICROS, micros_between, utc_day
from followgraph.operators.edges import drop_null_edges
from followgraph.plans.skew import (
    HotKeys,
    aggregate_high_cardinality,
    add_row_number_per_key,
)
from followgraph.plans.snapshot import store

CHANGE_SCHEMA = (
    "src bigint, dst bigint, present boolean, changed_at timestamp, event_id bigint"
)


def is_valid_event() -> Column:
    """Whether an event has both accounts and an event time, and is exactly a 'follow' or an 'unfollow'. Never null."""
    has_required_fields = "src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL AND kind IS NOT NULL"
    return F.expr(f"{has_required_fields} AND kind IN ('follow', 'unfollow')")


def is_follow() -> Column:
    """Whether an event is a valid follow of another account."""
    return F.expr("kind = 'follow' AND src <> dst AND event_time IS NOT NULL")


def is_late() -> Column:
    """Whether an event was logged more than 24 hours after its event time."""
    return micros_between("event_time", "logged_at") > DAY_MICROS


def latest_change_per_pair(changes: DataFrame) -> DataFrame:
    """Return each pair's latest change by ``changed_at``, then ``event_id``. Null timestamps sort as oldest."""
    latest = F.max(F.struct("changed_at", "event_id", "present")).alias("latest")
    pairs = changes.groupBy("src", "dst").agg(latest)
    return pairs.select(
        "src", "dst", "latest.present", "latest.changed_at", "latest.event_id"
    )


def events_to_changes(events: DataFrame) -> DataFrame:
    """Convert valid events to ``CHANGE_SCHEMA`` rows; ``present`` is true if the edge exists after the event."""
    valid_events = events.where(is_valid_event())
    return valid_events.selectExpr(
        "src",
        "dst",
        "kind = 'follow' AS present",
        "event_time AS changed_at",
        "event_id",
    )


def edges_to_changes(edges: DataFrame) -> DataFrame:
    """Convert a graph's distinct edges to baseline changes that sort before any event."""
    baseline_columns = [
        "true AS present",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS event_id",
    ]
    pairs = aggregate_high_cardinality(
        drop_null_edges(edges), "src", "dst", copies="count(1)"
    )
    return pairs.selectExpr("src", "dst", *baseline_columns)


def latest_changes_from_events(events: DataFrame) -> DataFrame:
    """Return each pair's latest valid event as a change record."""
    return latest_change_per_pair(events_to_changes(events))


def follow_periods(changes: DataFrame) -> DataFrame:
    """Build ``(src, dst, period_no, valid_from, valid_to)`` from materialized, deduplicated changes.

    A follow opens a period unless one is already open, and an unfollow closes it. ``valid_from`` is null for a period
    that predates all events, and ``valid_to`` is null for an open one. Row numbering for hot keys is spread across tasks.
    """
    hot_keys = HotKeys(changes, "src", "dst")
    ordered = store(
        add_row_number_per_key(
            changes.withColumn("turn", F.struct("changed_at", "event_id")),
            hot_keys,
            "turn",
        )
    ).frame
    previous = ordered.selectExpr(
        "src", "dst", "position + 1 AS position", "present AS was_present"
    )
    transitions = ordered.join(previous, ["src", "dst", "position"], "left").where(
        "present <> coalesce(was_present, false)"
    )
    numbered = add_row_number_per_key(
        transitions.select("src", "dst", "present", "changed_at", "turn"),
        hot_keys,
        "turn",
    )
    period_bounds = named_columns(
        valid_from="max(if(present, changed_at, NULL))",
        valid_to="max(if(present, NULL, changed_at))",
    )
    return numbered.groupBy(
        "src", "dst", F.expr("int((position + 1) div 2) AS period_no")
    ).agg(*period_bounds)


def compare_with_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(src, dst, in_old, in_new)``: whether each edge exists before and after applying ``changes``.

    Expects at most one change per pair, as returned by :func:`latest_changes_from_events`.
    """
    combined = (
        drop_null_edges(edges)
        .selectExpr("*", "NULL AS present")
        .union(changes.select("src", "dst", "present"))
    )
    return combined.groupBy("src", "dst").agg(
        *named_columns(
            in_old="max(present IS NULL)", in_new="max(present) IS NOT false"
        )
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of :func:`latest_changes_from_events` and return the resulting distinct edges.

    Edges without a matching change are preserved.
    """
    return compare_with_changes(edges, changes).where("in_new").select("src", "dst")


def follower_history(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(id, day, gained, lost, followers)`` for each account and UTC day on which its follower set changed.

    ``edges`` is the graph before any events. Follows of an existing edge are ignored, as are follows reverted on the
    same day. Events are first reduced to one per pair and day, so window partitions have at most one row per day.
    """
    initial_edges = drop_null_edges(edges).distinct()
    end_of_day_state = named_columns(
        present="max((event_time, event_id, kind)).kind = 'follow'"
    )
    daily = (
        events.where(is_valid_event())
        .groupBy("src", "dst", utc_day("event_time").alias("day"))
        .agg(*end_of_day_state)
    )
    previous_state = F.lag("present").over(
        Window.partitionBy("src", "dst").orderBy("day")
    )
    transitions = (
        daily.join(
            initial_edges.selectExpr("*", "true AS stored"), ["src", "dst"], "left"
        )
        .withColumn("was_present", F.coalesce(previous_state, "stored", F.lit(False)))
        .where("present <> was_present")
    )
    # Initial followers count as gained on a null day, which sorts first and seeds the running total.
    deltas = transitions.selectExpr("dst AS id", "day", "present").union(
        initial_edges.selectExpr("dst", "NULL", "true")
    )
    daily_counts = deltas.groupBy("id", "day").agg(
        *named_columns(gained="count_if(present)", lost="count_if(NOT present)")
    )
    cumulative_window = Window.partitionBy("id").orderBy(F.asc_nulls_first("day"))
    return daily_counts.withColumn(
        "followers", F.sum(F.expr("gained - lost")).over(cumulative_window)
    ).where("day IS NOT NULL")
