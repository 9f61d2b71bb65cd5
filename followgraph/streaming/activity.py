"""Streaming jobs over the follow event log. Results are independent of event arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.functions.times import (
    DAY_MICROS,
    SECOND_MICROS,
    micros_between,
    utc_hour,
)
from followgraph.operators.events import is_follow, is_late, is_valid_event
from followgraph.operators.top import top_k_per
from followgraph.plans.skew import join_many_to_many
from followgraph.sources.tables import EVENT_SCHEMA
from followgraph.sources.versioned import latest_by
from followgraph.streaming.base import StreamJob
from followgraph.streaming.event_log import EventLog


class EventIngestStream(StreamJob):
    """Deduplicate events, write valid ones to a table partitioned by ``event_day``, and quarantine the rest."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._events = EventLog(spark, f"{folder}/events")
        self.quarantine = EventLog(
            spark, f"{folder}/quarantine", time="logged_at", day="logged_day"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.land(batch_df.where(~is_valid_event()), batch_id)
        self._events.land(batch_df.where(is_valid_event()), batch_id)

    def read(self) -> DataFrame:
        """Return valid events with their ``event_day`` and a ``late`` flag for those logged late."""
        return self._events.read().withColumn("late", is_late())


def _sum_hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "hour_start").agg(
        *(F.sum(name).alias(name) for name in ("follows", "unfollows"))
    )


class HourlyGainStream(StreamJob):
    """Aggregate events into ``(id, hour_start, follows, unfollows, net)`` per followed account and UTC hour.

    Events logged more than a day late are excluded from the counts and written to the ``late_events`` table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._log = EventLog(spark, f"{folder}/events")
        schema = "id bigint, hour_start timestamp, follows bigint, unfollows bigint"
        self._hours = self.table("hours", schema, _sum_hourly_counts)
        self.late_events = self.table("late_events", EVENT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_valid_event())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self._log.land(batch_df, batch_id).events
        on_time_events = new_events.where(~is_late()).withColumn(
            "hour_start", utc_hour("event_time")
        )
        increments = on_time_events.selectExpr(
            "dst AS id",
            "hour_start",
            "int(kind = 'follow') AS follows",
            "int(kind = 'unfollow') AS unfollows",
        )
        self.late_events.append(batch_id, new_events.where(is_late()))
        self._hours.append(batch_id, _sum_hourly_counts(increments))

    def read(self) -> DataFrame:
        return self._hours.read().selectExpr("*", "follows - unfollows AS net")


class TrendingStream(StreamJob):
    """Rank the top ``k`` accounts by distinct new followers per window as ``(window_start, place, id, new_followers)``.

    Windows are 24 hours long and slide every 6 hours. Each batch re-ranks only the windows it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10) -> None:
        super().__init__(spark, folder)
        self._k = k
        self._log = EventLog(spark, f"{folder}/follows")
        schema = "window_start timestamp, place int, id bigint, new_followers bigint"
        self._leaders = self.table(
            "leaders", schema, latest_by("window_start", "place")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_follow())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events, days = self._log.land(batch_df, batch_id)
        window_start = F.window("event_time", "24 hours", "6 hours")["start"].alias(
            "window_start"
        )
        affected_windows = new_events.select(window_start).distinct()
        follower_gains = (
            self._log.read_days(days, batch_id, margin=1)
            .select(window_start, F.col("dst").alias("id"), "src")
            .groupBy("window_start", "id")
            .agg(F.count_distinct("src").alias("new_followers"))
        )
        top_accounts = top_k_per(
            follower_gains, "window_start", "new_followers", self._k, tie="id"
        )
        self._leaders.append(
            batch_id, top_accounts.join(affected_windows, "window_start")
        )

    def read(self) -> DataFrame:
        return self._leaders.read()


class FollowBackStream(StreamJob):
    """Match each follow to every follow-back within a day as ``(event_id, back_event_id, src, dst, delay_seconds)``.

    A match is written by the batch in which the second of its two events arrives.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._log = EventLog(spark, f"{folder}/follows")
        schema = "event_id bigint, back_event_id bigint, src bigint, dst bigint, delay_seconds bigint"
        self._matches = self.table("matches", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_follow())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events, days = self._log.land(batch_df, batch_id)
        prior_events = self._log.read_days(days, batch_id - 1, margin=1)
        candidate_events = new_events.selectExpr("*", "true AS fresh").union(
            prior_events.selectExpr("*", "false")
        )
        reversed_events = candidate_events.selectExpr(
            "dst AS src",
            "src AS dst",
            "event_day AS day",
            "event_id AS other_id",
            "event_time AS other_time",
            "fresh",
        )
        exploded_events = new_events.selectExpr(
            "*", "explode(array(event_day - 1, event_day, event_day + 1)) AS day"
        )
        # Two new events match in both directions, so keep only the match that starts from the earlier event.
        matches = (
            join_many_to_many(exploded_events, reversed_events, "src", "dst", "day")
            .withColumn("delay", micros_between("event_time", "other_time"))
            .where(
                f"abs(delay) <= {DAY_MICROS} AND (delay > 0 OR (delay < 0 AND NOT fresh))"
            )
        )
        follow_backs = matches.selectExpr(
            "if(delay > 0, event_id, other_id) AS event_id",
            "if(delay > 0, other_id, event_id) AS back_event_id",
            "if(delay > 0, src, dst) AS src",
            "if(delay > 0, dst, src) AS dst",
            f"abs(delay) div {SECOND_MICROS} AS delay_seconds",
        )
        self._matches.append(batch_id, follow_backs)

    def read(self) -> DataFrame:
        return self._matches.read()
