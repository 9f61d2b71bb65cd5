"""Tests that streaming jobs match their batch results despite out-of-order events and restarts after a crash."""

from collections import Counter
from datetime import timedelta

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from followgraph.plans import settings
from followgraph.queries import streams
from followgraph.sources import versioned
from followgraph.sources.streams import event_stream, line_stream, replay_events
from followgraph.streaming import event_log
from followgraph.streaming.activity import (
    EventIngestStream,
    FollowBackStream,
    HourlyGainStream,
    TrendingStream,
)
from followgraph.streaming.event_log import EventLog
from followgraph.streaming.sprees import FollowSpreeStream
from followgraph.streaming.totals import ClusterTotalStream, FollowerCountStream
from followgraph.streaming.triangles import NewTriangleStream
from tests.builders import (
    CLEAN_GRAPH,
    SMALL_BROADCASTS,
    START,
    edge_table,
    event,
    event_table,
    id_table,
    large_graph,
    collect_dict,
    messy_events,
    get_physical_plan,
    write_text,
)
from tests.comparison import assert_matches_rows, assert_matches_sql
from tests.failures import count_calls
from tests.measures import shuffled

EVENTS = messy_events(5)


@pytest.fixture(autouse=True)
def awkward_settings(spark, monkeypatch):
    """Use a time zone with a fractional-hour UTC offset and trigger table compaction early."""
    monkeypatch.setattr(versioned, "FOLD_WIDTH", 2)
    with settings.session_options(
        spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        yield


@pytest.fixture
def shuffled_events(spark, tmp_path):
    for file_index in range(3):
        event_table(spark, EVENTS[file_index::3]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/in")
    return event_stream(spark, f"{tmp_path}/in", files_per_batch=1)


@pytest.fixture
def database(spark):
    connection = duckdb.connect()
    connection.register("follow_events", event_table(spark, EVENTS).toArrow())
    connection.register("follow_edges", edge_table(spark, CLEAN_GRAPH).toArrow())
    return connection


def run_with_crash_and_restart(monkeypatch, job, stream):
    """Fail the job after the second micro-batch is written but before Spark commits it, then restart."""
    write_calls = count_calls(monkeypatch, job, "write_batch", fail_at=2)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        job.catch_up(stream)
    result = job.catch_up(stream)
    assert [batch_id for _, batch_id in write_calls] == [0, 1, 1, 2]
    return result


def event_ids(df):
    return Counter(row.event_id for row in df.collect())


def is_valid_event(row):
    return None not in row and row[3] in ("follow", "unfollow")


def test_follower_counts(spark, tmp_path, monkeypatch):
    input_path = write_text(
        tmp_path / "in", ["1,2", "1,2", "x"], ["1,2", "3,3"], ["", "4,3", "4,5"]
    )
    job = FollowerCountStream(spark, f"{tmp_path}/job")
    stream = line_stream(spark, input_path, files_per_batch=1)
    assert collect_dict(run_with_crash_and_restart(monkeypatch, job, stream)) == {
        2: 3,
        3: 2,
        5: 1,
    }
    (tmp_path / "in" / "later.csv").write_text("9,5\n")
    assert collect_dict(
        FollowerCountStream(spark, f"{tmp_path}/job").catch_up(stream)
    ) == {2: 3, 3: 2, 5: 2}


def test_cluster_totals(spark, tmp_path, monkeypatch):
    input_path = write_text(
        tmp_path / "in", ["1,1", "2,NaN"], ["3,2", "3,10"], ["4,-6", "5,20"]
    )
    job = ClusterTotalStream(spark, f"{tmp_path}/job", [1, 3, 100])
    totals = run_with_crash_and_restart(
        monkeypatch, job, line_stream(spark, input_path, files_per_batch=1)
    )
    assert collect_dict(totals) == {0: (1, 3, -1), 1: (3, 2, 15), 2: (100, 0, None)}


def test_event_ingest(spark, tmp_path, monkeypatch, shuffled_events, database):
    job = EventIngestStream(spark, f"{tmp_path}/job")
    ingested_df = run_with_crash_and_restart(monkeypatch, job, shuffled_events)
    assert_matches_sql(
        ingested_df.drop("logged_at"), database, streams.STREAM_EVENT_INGEST_SQL
    )
    assert all("/event_day=2024-03-" in path for path in ingested_df.inputFiles())
    assert event_ids(job.quarantine.read()) == Counter(
        {row[0] for row in EVENTS if not is_valid_event(row)}
    )


def test_hourly_gain(spark, tmp_path, monkeypatch, shuffled_events, database):
    job = HourlyGainStream(spark, f"{tmp_path}/job")
    assert_matches_sql(
        run_with_crash_and_restart(monkeypatch, job, shuffled_events),
        database,
        streams.STREAM_HOURLY_GAIN_SQL,
    )
    late_event_ids = {
        row[0]
        for row in EVENTS
        if is_valid_event(row) and (row[5] - row[4]).total_seconds() > 86400
    }
    assert event_ids(job.late_events.read()) == Counter(late_event_ids)


def test_trending(spark, tmp_path, monkeypatch, shuffled_events, database):
    trending_df = run_with_crash_and_restart(
        monkeypatch, TrendingStream(spark, f"{tmp_path}/job"), shuffled_events
    )
    assert_matches_sql(trending_df, database, streams.STREAM_TRENDING_SQL)


def test_follow_backs(spark, tmp_path, monkeypatch, shuffled_events, database):
    matches = run_with_crash_and_restart(
        monkeypatch, FollowBackStream(spark, f"{tmp_path}/job"), shuffled_events
    )
    assert_matches_sql(matches, database, streams.STREAM_FOLLOW_BACKS_SQL)


def test_new_triangles(spark, tmp_path, monkeypatch, shuffled_events, database):
    job = NewTriangleStream(spark, f"{tmp_path}/job", edge_table(spark, CLEAN_GRAPH))
    assert_matches_sql(
        run_with_crash_and_restart(monkeypatch, job, shuffled_events),
        database,
        streams.STREAM_NEW_TRIANGLES_SQL,
    )


def test_new_triangles_batch_does_not_shuffle_stored_graph(spark, tmp_path):
    job = NewTriangleStream(
        spark,
        str(tmp_path),
        large_graph(spark).union(spark.range(50_000).selectExpr("id", "7")),
    )
    with shuffled(spark) as initial_shuffle:
        job.write_batch(job.prepare(event_table(spark, [event(0, 7, -1, 0)])), 0)
    with shuffled(spark) as incremental_shuffle:
        job.write_batch(
            job.prepare(
                event_table(spark, [event(id_, -1, id_, 1) for id_ in range(10, 160)])
            ),
            1,
        )
    assert job.read().count() == 150
    assert incremental_shuffle.bytes < initial_shuffle.bytes / 30


def test_batch_too_large_to_broadcast_does_not_shuffle_stored_graph(spark, tmp_path):
    job = NewTriangleStream(
        spark,
        str(tmp_path),
        large_graph(spark).union(spark.range(200).selectExpr("id", "7")),
    )
    with shuffled(spark) as initial_shuffle:
        job.write_batch(job.prepare(event_table(spark, [event(0, 7, -1, 0)])), 0)
    with settings.session_options(spark, SMALL_BROADCASTS), shuffled(
        spark
    ) as incremental_shuffle:
        job.write_batch(
            job.prepare(
                event_table(spark, [event(id_, -1, id_, 1) for id_ in range(10, 160)])
            ),
            1,
        )
    assert sorted(job.read().select("a", "b", "c").collect()) == [
        (-1, id_, 7) for id_ in range(10, 160)
    ]
    assert incremental_shuffle.bytes < initial_shuffle.bytes / 15


def test_late_follow_merges_two_sessions_into_one_spree(spark, tmp_path, monkeypatch):
    # Each batch maps minutes from midnight to the followed account. A gap of exactly ten minutes does not end a session.
    batches = [
        {-12: 1, -10: 2, 40: 1, 41: 1, 42: 2},
        {10: 3, 11: 3, 12: 4, 13: 5, 24: 6},
        {0: 7, 13: 5},
    ]
    for batch in batches:
        events = [event(minute, 99, dst, minute / 60) for minute, dst in batch.items()]
        event_table(spark, events).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
    job = FollowSpreeStream(spark, f"{tmp_path}/job", min_accounts=3)
    sprees = run_with_crash_and_restart(
        monkeypatch, job, event_stream(spark, f"{tmp_path}/in", files_per_batch=1)
    )
    assert_matches_rows(
        sprees,
        [(99, START - timedelta(minutes=12), START + timedelta(minutes=13), 7, 6)],
    )


def test_event_log_prunes_partitions_to_requested_days(spark, tmp_path):
    log = EventLog(spark, str(tmp_path))
    _, days = log.land(
        event_table(spark, [event(day, 1, 2, 24 * day) for day in range(5)]), batch_id=0
    )
    pruned_df = log.read_days(days[:1], batch_id=0, margin=1)
    assert event_ids(pruned_df) == Counter([0, 1])
    assert "PartitionFilters: [isnotnull(event_day" in get_physical_plan(pruned_df)


def test_day_ranges_merges_sparse_days_to_fit_range_limit(spark, monkeypatch):
    monkeypatch.setattr(event_log, "MAX_DAY_RANGES", 3)
    days = id_table(spark, [-9000, 5, 6, 8, 8, 11, 400, 402])
    assert event_log.day_ranges(days, F.expr("date_from_unix_date(int(id))")) == [
        (-9000, -9000),
        (5, 11),
        (400, 402),
    ]


def test_replay_delivers_all_events_in_table_order(spark, tmp_path):
    batches = []
    writer = replay_events(
        event_table(spark, EVENTS), f"{tmp_path}/in", batches=4
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(event_ids(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    batch_size = len(EVENTS) // 4
    assert batches == [
        Counter(row[0] for row in EVENTS[start : start + batch_size])
        for start in range(0, len(EVENTS), batch_size)
    ]
