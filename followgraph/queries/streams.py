"""Reports that replay a table as a file stream and return a streaming job's final stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.plans.scratch import scratch_folder
from followgraph.queries import inputs, sql
from followgraph.sources.streams import replay_events, replay_lines
from followgraph.sources.tables import read_table
from followgraph.streaming.activity import (
    EventIngestStream,
    FollowBackStream,
    HourlyGainStream,
    TrendingStream,
)
from followgraph.streaming.sprees import FollowSpreeStream
from followgraph.streaming.totals import ClusterTotalStream, FollowerCountStream
from followgraph.streaming.triangles import NewTriangleStream

_IS_LATE = "logged_at > event_time + INTERVAL 24 HOUR"


def _read_line_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_lines(
        read_table(spark, data_dir, table), scratch_folder(spark, "arrivals")
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_events(
        inputs.follow_events(spark, data_dir), scratch_folder(spark, "arrivals")
    )


def stream_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update follower counts incrementally as the crawl's text files arrive."""
    return FollowerCountStream(spark, inputs.new_output_folder(spark)).catch_up(
        _read_line_stream(spark, data_dir, "edge_lines")
    )


STREAM_FOLLOWER_COUNTS_SQL = (
    f"WITH {sql.CRAWLED_EDGES}, {sql.FOLLOWER_COUNTS} SELECT id, followers FROM counts"
)


def stream_cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update cluster sizes and means for the 'wide' centroids incrementally as count files arrive."""
    job = ClusterTotalStream(
        spark,
        inputs.new_output_folder(spark),
        inputs.read_named_centroids(spark, data_dir, "wide"),
    )
    return job.catch_up(_read_line_stream(spark, data_dir, "count_lines"))


STREAM_CLUSTER_TOTALS_SQL = f"""
WITH {sql.REPORTED_POINTS}, {sql.kmeans_ctes(sql.stored_seeds_query("wide"), 1)}
SELECT cid, previous AS centroid, size, if(size > 0, c.centroid, NULL) AS mean FROM clusters_1 c"""


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid events from the log exactly once and flag late arrivals."""
    return (
        EventIngestStream(spark, inputs.new_output_folder(spark))
        .catch_up(_events(spark, data_dir))
        .drop("logged_at")
    )


STREAM_EVENT_INGEST_SQL = f"""
WITH {sql.VALID_EVENTS}
SELECT event_id, src, dst, kind, event_time, make_timestamp(epoch_us(event_time))::DATE AS event_day,
       {_IS_LATE} AS late
FROM usable"""


def stream_hourly_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count follows and unfollows per account and hour, excluding events logged more than 24 hours late."""
    return HourlyGainStream(spark, inputs.new_output_folder(spark)).catch_up(
        _events(spark, data_dir)
    )


STREAM_HOURLY_GAIN_SQL = f"""
WITH {sql.VALID_EVENTS}
SELECT dst AS id, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
       count(*) FILTER (kind = 'follow') AS follows, count(*) FILTER (kind = 'unfollow') AS unfollows,
       follows - unfollows AS net
FROM usable WHERE NOT {_IS_LATE} GROUP BY 1, 2"""


def stream_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 accounts by new followers in each 24-hour sliding window."""
    return TrendingStream(spark, inputs.new_output_folder(spark)).catch_up(
        _events(spark, data_dir)
    )


STREAM_TRENDING_SQL = f"""
WITH {sql.FOLLOWS}, windowed AS (
    SELECT src, dst, to_timestamp((floor(epoch(event_time) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM follows)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT src) DESC, dst)::INT AS place,
       dst AS id, count(DISTINCT src) AS new_followers
FROM windowed GROUP BY window_start, dst QUALIFY place <= 10"""


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find follows that are reciprocated within 24 hours."""
    return FollowBackStream(spark, inputs.new_output_folder(spark)).catch_up(
        _events(spark, data_dir)
    )


STREAM_FOLLOW_BACKS_SQL = f"""
WITH {sql.FOLLOWS}
SELECT x.event_id, y.event_id AS back_event_id, x.src, x.dst,
       (epoch_us(y.event_time) - epoch_us(x.event_time)) // 1000000 AS delay_seconds
FROM follows x JOIN follows y ON y.src = x.dst AND y.dst = x.src
WHERE y.event_time > x.event_time AND y.event_time <= x.event_time + INTERVAL 24 HOUR"""


def stream_new_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the directed triangles that new follow events close in the stored graph."""
    job = NewTriangleStream(
        spark,
        inputs.new_output_folder(spark),
        inputs.read_stored_edges(spark, data_dir),
    )
    return job.catch_up(_events(spark, data_dir))


STREAM_NEW_TRIANGLES_SQL = f"""
WITH {sql.FOLLOWS}, timed AS MATERIALIZED (
    SELECT src, dst, min(event_time) AS since FROM follows ANTI JOIN follow_edges USING (src, dst) GROUP BY src, dst
    UNION SELECT src, dst, NULL FROM follow_edges WHERE src <> dst)
SELECT x.src AS a, y.src AS b, z.src AS c, greatest(x.since, y.since, z.since) AS closed_at
FROM timed x JOIN timed y ON x.dst = y.src JOIN timed z ON y.dst = z.src AND z.dst = x.src
WHERE x.src < y.src AND x.src < z.src AND closed_at IS NOT NULL"""


def stream_follow_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions in which an account follows at least 10 others, with gaps of at most 10 minutes."""
    return FollowSpreeStream(spark, inputs.new_output_folder(spark)).catch_up(
        _events(spark, data_dir)
    )


STREAM_FOLLOW_SPREES_SQL = f"""
WITH {sql.FOLLOWS},
gaps AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY src ORDER BY event_time) AS gap FROM follows),
sittings AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (PARTITION BY src ORDER BY event_time) AS sitting
    FROM gaps)
SELECT src AS id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS follows,
       count(DISTINCT dst) AS accounts
FROM sittings GROUP BY src, sitting HAVING accounts >= 10"""
