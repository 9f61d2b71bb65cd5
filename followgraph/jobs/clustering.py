"""K-means jobs on text files. Iteration i writes its ``centroid,previous`` lines to the directory ``<prefix>i``."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs.edge_files import count_followers
from followgraph.operators import kmeans
from followgraph.operators.tiers import DEFAULT_SEEDS
from followgraph.sources import files
from followgraph.sources.sinks import write_csv
from followgraph.sources.tables import create_local_df
from followgraph.sources.text import read_centroids, read_points

log = logging.getLogger(__name__)


def _load_centroids(
    spark: SparkSession, folder: str, on_bad: str = "fail"
) -> list[float]:
    return kmeans.init_centroids(
        kmeans.collect_centroids(read_centroids(spark, folder, on_bad))
    )


def _write_centroids(
    spark: SparkSession, clusters: Sequence[kmeans.Cluster], folder: str, replace: bool
) -> None:
    clusters_df = create_local_df(spark, clusters, kmeans.CLUSTER_SCHEMA)
    write_csv(clusters_df.select("centroid", "previous").coalesce(1), folder, replace)


def _restore_history(
    histogram: kmeans.ValueHistogram,
    seeds: list[float],
    prefix: str,
    max_iterations: int,
) -> kmeans.History:
    """Restore the completed iterations of an interrupted run, recomputing all cluster sizes and SSEs in one pass."""
    spark = histogram.frame.sparkSession
    checkpoints = []
    while len(checkpoints) < max_iterations and files.exists(
        spark, f"{prefix}{len(checkpoints) + 1}/_SUCCESS"
    ):
        checkpoints.append(_load_centroids(spark, f"{prefix}{len(checkpoints) + 1}"))
    history = histogram.update([seeds, *checkpoints][:-1])
    for iteration, (centroids, clusters) in enumerate(
        zip(checkpoints, history, strict=True), 1
    ):
        if len(centroids) != len(clusters) or not np.allclose(
            centroids, kmeans.get_centroids(clusters), rtol=1e-9
        ):
            raise FileExistsError(
                f"{prefix}{iteration} was written by a run with other points or centroids"
            )
    return history


def _run_kmeans(
    points: DataFrame, seeds: Iterable[float], prefix: str, max_iterations: int
) -> kmeans.History:
    seeds = kmeans.init_centroids(seeds)
    histogram = kmeans.ValueHistogram(points)
    history = _restore_history(histogram, seeds, prefix, max_iterations)
    while not kmeans.is_finished(history, max_iterations):
        history += histogram.update(
            [kmeans.get_centroids(history[-1]) if history else seeds]
        )
        _write_centroids(
            points.sparkSession, history[-1], f"{prefix}{len(history)}", replace=True
        )
        log.info(
            "iteration %d: total sse %.3f",
            len(history),
            sum(cluster.sse for cluster in history[-1]),
        )
    return history


def cluster_counts(
    spark: SparkSession,
    input_dir: str,
    prefix: str,
    max_iterations: int = 10,
    on_bad: str = "fail",
) -> DataFrame:
    """Cluster ``id,count`` lines with k-means, starting from the centroids in the directory ``<prefix>0``.

    A rerun resumes after the last completed iteration. Returns the clusters of every iteration.
    """
    seeds = _load_centroids(spark, f"{prefix}0", on_bad)
    return kmeans.history_to_df(
        spark,
        _run_kmeans(
            read_points(spark, input_dir, on_bad), seeds, prefix, max_iterations
        ),
    )


def cluster_followers(
    spark: SparkSession,
    input_dir: str,
    counts_dir: str,
    prefix: str,
    seeds: Sequence[float] = DEFAULT_SEEDS,
    max_iterations: int = 10,
    on_bad: str = "fail",
) -> DataFrame:
    """Count followers in a text edge list, write the counts, and cluster the accounts by follower count.

    Returns the clusters of the last iteration.
    """
    count_followers(spark, input_dir, counts_dir, on_bad=on_bad)
    history = _run_kmeans(read_points(spark, counts_dir), seeds, prefix, max_iterations)
    return create_local_df(spark, history[-1], kmeans.CLUSTER_SCHEMA)


def finish_clustering(
    spark: SparkSession,
    input_dir: str,
    centroid_dir: str,
    output_dir: str,
    on_bad: str = "fail",
) -> DataFrame:
    """Resume k-means from stored centroids, run until the assignments converge, and write the final centroids.

    Returns ``(id, value, cid, centroid)`` for every point.
    """
    files.require_absent(spark, output_dir)
    points = read_points(spark, input_dir, on_bad)
    seeds = _load_centroids(spark, centroid_dir, on_bad)
    clusters = kmeans.kmeans(
        points, seeds, max_iterations=None, stop=kmeans.clusters_repeat
    )[-1]
    _write_centroids(spark, clusters, output_dir, replace=False)
    return kmeans.label_points(points, clusters)
