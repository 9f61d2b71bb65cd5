"""Follow history stored as validity periods (SCD Type 2), for point-in-time queries of the graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators.events import (
    CHANGE_SCHEMA,
    events_to_changes,
    follow_periods,
    edges_to_changes,
)
from followgraph.plans.buckets import hash_bucket, filter_bucketed_by_keys
from followgraph.plans.skew import bloom_anti_join
from followgraph.plans.snapshot import store
from followgraph.sources.tables import read_edge_table, read_event_table
from followgraph.sources.versioned import VersionedTable, latest_by

PERIOD_SCHEMA = (
    "src bigint, dst bigint, period_no int, valid_from timestamp, valid_to timestamp"
)
_get_latest_periods = latest_by("src", "dst", "period_no")


class FollowPeriodTable:
    """The :func:`follow_periods` of every pair, updated incrementally from event batches that may arrive out of order.

    The full change log is stored alongside the periods, and each batch recomputes the periods of the affected pairs.
    A late-arriving event can shift or split a period but never reduces the period count, so an upsert is sufficient.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._changes = VersionedTable(
            spark,
            f"{table_dir}/changes",
            CHANGE_SCHEMA,
            bucket=hash_bucket("src", "dst"),
        )
        self._periods = VersionedTable(
            spark, f"{table_dir}/periods", PERIOD_SCHEMA, _get_latest_periods
        )

    def create(self, edges: DataFrame) -> None:
        """Create the table with an open period for each distinct edge of the initial graph, before any events."""
        self._periods.require_new()
        initial_edges = self._changes.replace(0, edges_to_changes(edges))
        null_bounds = (
            f"timestamp(NULL) AS {column}" for column in ("valid_from", "valid_to")
        )
        self._periods.replace(
            0, initial_edges.selectExpr("src", "dst", "1 AS period_no", *null_bounds)
        )

    def apply(self, events: DataFrame) -> None:
        """Apply a batch of events idempotently. The batch is committed when its periods are written."""
        version = self._periods.next_version()
        incoming = store(events_to_changes(events).distinct())
        change_log = self._changes.read_unmerged(version - 1).drop("version")
        history = store(
            filter_bucketed_by_keys(change_log, incoming, "src", "dst")
        ).frame
        new_changes = self._changes.append(
            version, incoming.frame.join(history, "event_id", "left_anti")
        )
        self._periods.append(version, follow_periods(history.unionByName(new_changes)))

    def read(self) -> DataFrame:
        """Return all periods as ``(src, dst, period_no, valid_from, valid_to)``.

        Most periods are unchanged since the initial load, so they skip the merge. A closed period never reopens.
        """
        unmerged = self._periods.read_unmerged()
        initial = unmerged.where("version = 0").drop("version")
        updates = unmerged.where("version > 0")
        closed_pairs = store(
            updates.where("valid_from IS NULL AND valid_to IS NOT NULL").select(
                "src", "dst"
            )
        )
        changed = _get_latest_periods(
            updates.where("valid_from IS NOT NULL OR valid_to IS NOT NULL")
        )
        return changed.unionByName(bloom_anti_join(initial, closed_pairs, "src", "dst"))

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the edges ``(src, dst)`` after all events up to and including ``timestamp``."""
        started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
        return self.read().where(
            started & (F.col("valid_to").isNull() | (F.col("valid_to") > timestamp))
        )["src", "dst"]


def update_periods(
    spark: SparkSession, event_table: str, table_dir: str, edge_table: str | None = None
) -> DataFrame:
    """Apply a batch of follow events to the stored validity periods.

    On the first run, pass ``edge_table`` to initialize the periods. Returns all periods.
    """
    table = FollowPeriodTable(spark, table_dir)
    if edge_table is not None:
        table.create(read_edge_table(spark, edge_table))
    table.apply(read_event_table(spark, event_table))
    return table.read()
