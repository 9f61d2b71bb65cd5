"""Launch streaming jobs by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.operators.kmeans import collect_centroids, init_centroids
from followgraph.sources.streams import event_stream, line_stream
from followgraph.sources.tables import read_edge_table
from followgraph.sources.text import read_centroids
from followgraph.streaming.activity import (
    EventIngestStream,
    FollowBackStream,
    HourlyGainStream,
    TrendingStream,
)
from followgraph.streaming.base import StreamJob
from followgraph.streaming.sprees import FollowSpreeStream
from followgraph.streaming.totals import ClusterTotalStream, FollowerCountStream
from followgraph.streaming.triangles import NewTriangleStream

LINE_JOBS = {
    "follower-counts": FollowerCountStream,
    "cluster-totals": ClusterTotalStream,
}
EVENT_JOBS = {
    "event-ingest": EventIngestStream,
    "hourly-gain": HourlyGainStream,
    "trending": TrendingStream,
    "follow-backs": FollowBackStream,
    "follow-sprees": FollowSpreeStream,
    "new-triangles": NewTriangleStream,
}
JOB_NAMES = (*LINE_JOBS, *EVENT_JOBS)


def _build_job(
    spark: SparkSession,
    job: str,
    folder: str,
    edge_table: str | None,
    centroid_dir: str | None,
) -> StreamJob:
    job_class = (LINE_JOBS | EVENT_JOBS)[job]
    if job_class is NewTriangleStream:
        if edge_table is None:
            raise ValueError(f"{job} needs an edge table")
        return job_class(spark, folder, read_edge_table(spark, edge_table))
    if job_class is ClusterTotalStream:
        if centroid_dir is None:
            raise ValueError(f"{job} needs a folder of centroids")
        return job_class(
            spark,
            folder,
            init_centroids(collect_centroids(read_centroids(spark, centroid_dir))),
        )
    return job_class(spark, folder)


def run_stream(
    spark: SparkSession,
    job: str,
    input_dir: str,
    output_dir: str,
    edge_table: str | None = None,
    centroid_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job on the files in a directory, resuming from its checkpoint.

    The job stops after processing all available data, unless an interval is given. new-triangles requires the stored
    graph's edge table, and cluster-totals requires a directory of centroids. Returns the job's stored result.
    """
    stream = (line_stream if job in LINE_JOBS else event_stream)(
        spark, input_dir, files_per_batch
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream_job = _build_job(spark, job, output_dir, edge_table, centroid_dir)
    stream_job.start(stream, **trigger).awaitTermination()
    return stream_job.read()
