"""Tables maintained incrementally from batches of follow events.

Applying a batch is idempotent, and a batch that fails partway leaves the previous table version readable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.functions.named import named_columns
from followgraph.functions.times import DAY_MICROS, utc_day
from followgraph.operators.degrees import follower_counts
from followgraph.operators.events import (
    CHANGE_SCHEMA,
    apply_changes,
    latest_changes_from_events,
    latest_change_per_pair,
    edges_to_changes,
)
from followgraph.operators.traversal import (
    distances,
    refresh_distances,
    single_source_starts,
)
from followgraph.plans.buckets import hash_bucket, filter_bucketed_by_keys
from followgraph.plans.snapshot import Snapshot, store
from followgraph.sources.tables import read_edge_table, read_event_table
from followgraph.sources.versioned import VersionedTable, latest_by


def daily_batches(events: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split an event log by ``logged_at`` into at most ``batches`` batches of whole UTC days, oldest first."""
    epoch_day = F.unix_date(utc_day("logged_at"))
    first_day, last_day = events.agg(F.min(epoch_day), F.max(epoch_day)).first()
    if first_day is None:
        return
    days_per_batch = math.ceil((last_day - first_day + 1) / batches)
    for start in range(first_day, last_day + 1, days_per_batch):
        start_ts, end_ts = (
            F.timestamp_micros(F.lit(day * DAY_MICROS))
            for day in (start, start + days_per_batch)
        )
        yield events.where(
            (F.col("logged_at") >= start_ts) & (F.col("logged_at") < end_ts)
        )


def _get_latest_pairs(rows: DataFrame) -> DataFrame:
    """Return the latest row for each pair. Most pairs have only their initial row and skip the aggregation."""
    changed = latest_change_per_pair(rows.where("changed_at IS NOT NULL"))
    unchanged = (
        rows.where("changed_at IS NULL")
        .select("src", "dst")
        .join(changed, ["src", "dst"], "left_anti")
    )
    return changed.unionByName(
        unchanged.selectExpr("*", "true AS present"), allowMissingColumns=True
    )


def _pair_state_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    return VersionedTable(
        spark,
        table_dir,
        CHANGE_SCHEMA,
        _get_latest_pairs,
        bucket=hash_bucket("src", "dst"),
    )


class EdgeTable:
    """The current follower graph, stored as a merge-on-read table.

    A batch appends only each pair's latest event, and readers take the latest across all batches. Unfollowed pairs are
    kept as tombstones, so batch order doesn't matter: a late-arriving event can't overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = VersionedTable(spark, table_dir, CHANGE_SCHEMA, _get_latest_pairs)

    def create(self, edges: DataFrame) -> None:
        """Create the table from the distinct edges of the initial graph, before any events."""
        self._table.require_new()
        self._table.replace(0, edges_to_changes(edges))

    def merge(self, events: DataFrame) -> None:
        """Apply a batch of events, at a cost that depends only on the batch."""
        self._table.append(
            self._table.next_version(), latest_changes_from_events(events)
        )

    def read(self) -> DataFrame:
        """Return ``(src, dst, changed_at)`` for the current edges. ``changed_at`` is null for edges with no events."""
        return self._table.read().where("present").select("src", "dst", "changed_at")


class FollowerCountTable:
    """Distinct follower counts per account, with the followers ``gained`` and ``lost`` since the table was created.

    Per-pair state is stored alongside the counts so that duplicate follows are not counted. A batch looks up only
    its own pairs and accounts, and rewrites only the accounts whose followers changed. The counts are written last,
    which commits the batch.
    """

    COUNTS = ("followers", "gained", "lost")

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._pairs = _pair_state_table(spark, f"{table_dir}/pairs")
        schema = "id bigint, followers bigint, gained bigint, lost bigint"
        self._counts = VersionedTable(
            spark,
            f"{table_dir}/counts",
            schema,
            latest_by("id"),
            bucket=hash_bucket("id"),
        )

    def create(self, edges: DataFrame) -> None:
        """Create the table with the follower counts of the initial graph, before any events."""
        self._counts.require_new()
        edges = self._pairs.replace(0, edges_to_changes(edges))
        self._counts.replace(
            0, follower_counts(edges).selectExpr("*", "0L AS gained", "0L AS lost")
        )

    def upsert(self, events: DataFrame) -> None:
        """Apply a batch of events by upserting the counts of the affected accounts."""
        version = self._counts.next_version()
        changes = store(latest_changes_from_events(events))
        delta_aggs = named_columns(
            followers_step="sum(step)",
            gained_step="sum(if(original, 0, step))",
            lost_step="sum(if(original, -step, 0))",
        )
        deltas = store(
            self._flips(changes, version)
            .groupBy(F.col("dst").alias("id"))
            .agg(*delta_aggs)
        )
        previous_counts = latest_by("id")(
            filter_bucketed_by_keys(
                self._counts.read_unmerged(version - 1), deltas, "id"
            )
        )
        updated_counts = deltas.frame.join(previous_counts, "id", "left").selectExpr(
            "id",
            *(f"coalesce({name}, 0) + {name}_step AS {name}" for name in self.COUNTS),
        )
        self._pairs.append(version, changes.frame)
        self._counts.append(version, updated_counts)

    def read(self) -> DataFrame:
        """Return ``(id, followers, gained, lost)`` for accounts with followers in the current or initial graph."""
        return self._counts.read().where("followers > 0 OR lost > 0")

    def _flips(self, changes: Snapshot, version: int) -> DataFrame:
        """Return ``(dst, step, original)`` for each pair that the changes add (step 1) or remove (step -1)."""
        # Only version 0 rows have a null changed_at, and that version is never compacted into a later one.
        state_aggs = named_columns(
            was="max((changed_at, event_id, present))",
            original="max(changed_at IS NULL)",
        )
        history = filter_bucketed_by_keys(
            self._pairs.read_unmerged(version - 1), changes, "src", "dst"
        )
        previous_state = history.groupBy("src", "dst").agg(*state_aggs)
        return (
            changes.frame.join(previous_state, ["src", "dst"], "left")
            .where(
                "was.changed_at IS NULL OR (changed_at, event_id) > (was.changed_at, was.event_id)"
            )
            .where("present <> coalesce(was.present, false)")
            .selectExpr(
                "dst",
                "if(present, 1L, -1L) AS step",
                "coalesce(original, false) AS original",
            )
        )


class DistanceTable:
    """Hop distances ``(id, dist)`` of the accounts reachable from a single source.

    Each pair's latest event is stored alongside the distances, so a late-arriving event can't overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = VersionedTable(spark, table_dir, "id bigint, dist int")
        self._pairs = _pair_state_table(spark, f"{table_dir}/pairs")

    def create(self, edges: DataFrame, source: int) -> None:
        """Create the table with the distances from ``source`` in the initial graph, before any events."""
        self._table.require_new()
        self._table.replace(
            0, distances(edges, single_source_starts(edges.sparkSession, source))
        )

    def refresh(self, edges: DataFrame, events: DataFrame) -> DataFrame:
        """Update the stored distances for a batch of ``events``, given the ``edges`` before the batch.

        Returns ``(id, old_dist, new_dist)`` for the accounts whose distance changed; null means unreachable.
        """
        version = self._table.next_version()
        old_dists = self.read()
        incoming = store(latest_changes_from_events(events))
        history = filter_bucketed_by_keys(
            self._pairs.read_unmerged(version - 1), incoming, "src", "dst"
        ).drop("version")
        changes = self._pairs.append(
            version,
            store(latest_change_per_pair(incoming.frame.unionByName(history))).frame,
        )
        new_dists = self._table.replace(
            version,
            refresh_distances(
                store(apply_changes(edges, changes)).frame, old_dists, changes
            ),
        )
        joined = old_dists.toDF("id", "old_dist").join(
            new_dists.toDF("id", "new_dist"), "id", "full"
        )
        return joined.where("old_dist IS DISTINCT FROM new_dist")

    def read(self) -> DataFrame:
        """Return ``(id, dist)`` for each account reachable from the source."""
        return self._table.read()


def merge_events(
    spark: SparkSession, event_table: str, table_dir: str, edge_table: str | None = None
) -> DataFrame:
    """Merge a batch of follow events into the current follower graph.

    On the first run, pass ``edge_table`` to initialize the graph. Returns ``(src, dst, changed_at)``.
    """
    table = EdgeTable(spark, table_dir)
    if edge_table is not None:
        table.create(read_edge_table(spark, edge_table))
    table.merge(read_event_table(spark, event_table))
    return table.read()


def upsert_counts(
    spark: SparkSession, event_table: str, table_dir: str, edge_table: str | None = None
) -> DataFrame:
    """Apply a batch of follow events to the stored follower counts.

    On the first run, pass ``edge_table`` to initialize the counts. Returns ``(id, followers, gained, lost)``.
    """
    table = FollowerCountTable(spark, table_dir)
    if edge_table is not None:
        table.create(read_edge_table(spark, edge_table))
    table.upsert(read_event_table(spark, event_table))
    return table.read()


def update_distances(
    spark: SparkSession,
    edge_table: str,
    event_table: str,
    table_dir: str,
    source: int | None = None,
) -> DataFrame:
    """Update the stored hop distances with a batch of follow events.

    ``edge_table`` is the graph before the batch. On the first run, pass ``source`` to initialize the distances.
    Returns ``(id, old_dist, new_dist)`` for the accounts whose distance changed.
    """
    edges = read_edge_table(spark, edge_table)
    table = DistanceTable(spark, table_dir)
    if source is not None:
        table.create(edges, source)
    return table.refresh(edges, read_event_table(spark, event_table))
