"""Detect sessions in which one account follows many others in quick succession, a sign of follow spam."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.functions.times import SECOND_MICROS, micros_between, utc_day
from followgraph.operators.events import is_follow
from followgraph.plans.buckets import hash_bucket, filter_bucketed_by_keys
from followgraph.plans.skew import lookup_join
from followgraph.plans.snapshot import store
from followgraph.sources.versioned import VersionedTable
from followgraph.streaming.base import StreamJob
from followgraph.streaming.event_log import EventLog, day_ranges

SESSION_SCHEMA = "id bigint, started_at timestamp, ended_at timestamp, follows bigint, accounts bigint"


class FollowSpreeStream(StreamJob):
    """Report sessions with at least ``min_accounts`` followees as ``(id, started_at, ended_at, follows, accounts)``.

    A session ends after more than ``gap_seconds`` of inactivity. A late follow can merge two sessions of any age, so
    all sessions are stored in a table instead of watermarked session windows. Each batch recomputes only the sessions
    it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 600,
        min_accounts: int = 10,
    ) -> None:
        super().__init__(spark, folder)
        self._gap = gap_seconds * SECOND_MICROS
        self._min_accounts = min_accounts
        self._log = EventLog(spark, f"{folder}/follows")
        # Sessions only grow, so merging intervals across batches yields the latest state of each session.
        self._sittings = VersionedTable(
            spark,
            f"{folder}/sittings",
            SESSION_SCHEMA,
            self._join_spans,
            bucket=hash_bucket("id"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_follow())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = self._log.land(batch_df, batch_id).events.groupBy(
            F.col("src").alias("id"), self._tick("event_time")
        )
        incoming = store(
            grouped.agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
            )
        )
        key_cols = ("id", "started_at", "ended_at")
        existing = filter_bucketed_by_keys(
            self._sittings.read_unmerged(batch_id - 1), incoming, "id"
        )
        intervals = existing.selectExpr(*key_cols, "false AS touched").union(
            incoming.frame.selectExpr(*key_cols, "true")
        )
        affected_sessions = self._join_spans(intervals).where("touched")
        bin_start = F.explode(
            F.sequence(
                self._tick("started_at"), self._tick("ended_at"), F.lit(self._gap)
            )
        )
        bins = store(affected_sessions.select(*key_cols, bin_start.alias("tick")))

        timestamps = bins.frame.select(
            F.explode(F.array(F.timestamp_micros("tick"), "ended_at")).alias("time")
        )
        follows = self._log.read_days(day_ranges(timestamps, utc_day("time")), batch_id)
        sessionized = lookup_join(
            follows.select(F.col("src").alias("id"), "dst", self._tick("event_time")),
            bins,
            "id",
            "tick",
        )
        counts = F.count("*").alias("follows"), F.count_distinct("dst").alias(
            "accounts"
        )
        self._sittings.append(batch_id, sessionized.groupBy(*key_cols).agg(*counts))

    def read(self) -> DataFrame:
        sessions = self._sittings.read_unmerged().drop("version", "bucket")
        return self._join_spans(sessions.where(F.col("accounts") >= self._min_accounts))

    def _tick(self, time_col: str) -> Column:
        """Floor a timestamp to the start of its time bin, in epoch microseconds.

        Bins are as wide as the session gap, so an account's follows within one bin belong to the same session.
        """
        return (
            F.unix_micros(time_col) - F.pmod(F.unix_micros(time_col), F.lit(self._gap))
        ).alias("tick")

    def _join_spans(self, intervals: DataFrame) -> DataFrame:
        """Merge each account's intervals that are at most one session gap apart, taking the max of other columns."""
        account_window = Window.partitionBy("id").orderBy("started_at", "ended_at")
        prev_end = F.max("ended_at").over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_id = F.count_if(
            micros_between("before", "started_at") > self._gap
        ).over(account_window)
        max_exprs = (
            F.max(name).alias(name)
            for name in intervals.columns
            if name not in ("id", "started_at")
        )
        sessionized = intervals.withColumn("before", prev_end).withColumn(
            "sitting", session_id
        )
        return (
            sessionized.groupBy("id", "sitting")
            .agg(F.min("started_at").alias("started_at"), *max_exprs)
            .drop("sitting")
        )
