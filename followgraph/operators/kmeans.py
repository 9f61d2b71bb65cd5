"""One-dimensional k-means (Lloyd's algorithm) on points ``(id, value)``, from given initial centroids.

Centroids are kept in ascending order, and a cluster's ``cid`` is its index. Each point is assigned to the nearest
centroid, the lower one on a tie. Each centroid is updated to the mean of its points, or unchanged if it has none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from followgraph.functions.nearest import nearest_index
from followgraph.plans import settings
from followgraph.plans.snapshot import store
from followgraph.sources.tables import create_local_df

# Centroids are embedded as literals in every query plan, so their number is capped.
MAX_CENTROIDS = 10_000
MAX_RUNS = 100
CLUSTER_SCHEMA = "cid int, centroid double, previous double, size bigint, sse double, low double, high double"


class Cluster(NamedTuple):
    """Cluster statistics after an iteration; ``sse`` is the sum of squared errors about the new ``centroid``."""

    cid: int
    centroid: float
    previous: float
    size: int = 0
    sse: float = 0.0
    low: float | None = None
    high: float | None = None


History = list[list[Cluster]]
StopRule = Callable[[History], bool]


def _collect_distinct(centroids: DataFrame, limit: int = MAX_CENTROIDS) -> list[Row]:
    rows = centroids.distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} centroids")
    return sorted(rows)


def collect_centroids(centroids: DataFrame) -> list[float]:
    """Collect the distinct values of the ``centroid`` column in ascending order."""
    return [row.centroid for row in _collect_distinct(centroids.select("centroid"))]


def collect_centroid_sets(
    centroids: DataFrame, key_column: str
) -> dict[str, list[float]]:
    """Collect centroids as in :func:`collect_centroids`, grouped by ``key_column``."""
    centroids_by_key = defaultdict(list)
    for key, centroid in _collect_distinct(
        centroids.select(key_column, "centroid"), MAX_RUNS * MAX_CENTROIDS
    ):
        centroids_by_key[key].append(centroid)
        if len(centroids_by_key[key]) > MAX_CENTROIDS:
            raise ValueError(f"more than {MAX_CENTROIDS} centroids in {key}")
    return dict(centroids_by_key)


def centroids_to_df(spark: SparkSession, centroids: Sequence[float]) -> DataFrame:
    """Convert centroids to a ``(cid, centroid)`` DataFrame."""
    return create_local_df(
        spark, enumerate(map(float, centroids)), "cid int, centroid double"
    )


def assign_clusters(points: DataFrame, centroids: Sequence[float]) -> DataFrame:
    """Add ``cid`` to each point with a non-null value, using binary search and no shuffle."""
    if any(lower >= upper for lower, upper in pairwise(centroids)):
        raise ValueError("centroids must be distinct and ascending")
    if not centroids:
        return points.where("false").withColumn("cid", F.lit(0))
    return points.where("value IS NOT NULL").withColumn(
        "cid", nearest_index("value", centroids)
    )


def cluster_sse(assigned: DataFrame) -> DataFrame:
    """Return ``(cid, size, mean, sse)`` for each non-empty cluster."""
    return assigned.groupBy("cid").agg(
        F.count("*").alias("size"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("*")).alias("sse"),
    )


def update_centroids(points: DataFrame, centroids: Sequence[float]) -> DataFrame:
    """Run one iteration in a single pass over the points and return ``(cid, previous, size, centroid, sse)``."""
    stats = cluster_sse(assign_clusters(points, centroids))
    all_clusters = (
        centroids_to_df(points.sparkSession, centroids)
        .toDF("cid", "previous")
        .join(stats, "cid", "left")
    )
    return all_clusters.selectExpr(
        "cid",
        "previous",
        "nvl(size, 0) AS size",
        "nvl(mean, previous) AS centroid",
        "nvl(sse, 0) AS sse",
    )


def _merge_cluster_stats(cid: int, previous: float, partials: Sequence[Row]) -> Cluster:
    """Merge per-weight partial aggregates, using the parallel variance formula to avoid precision loss."""
    if not partials:
        return Cluster(cid, previous, previous)
    size = sum(row.weight * row.values for row in partials)
    low = min(row.low for row in partials)
    high = max(row.high for row in partials)
    mean = min(high, max(low, sum(row.weight * row.total for row in partials) / size))
    deviations = [row.total / row.values - mean for row in partials]
    sse = sum(
        row.weight * row.values * (row.variance + deviation * deviation)
        for row, deviation in zip(partials, deviations, strict=True)
    )
    return Cluster(cid, mean, previous, size, sse, low, high)


class ValueHistogram:
    """Points pre-aggregated by value, so that iterations don't rescan the input.

    Each value's count is decomposed into power-of-two weights. Values of equal weight can then use Spark's built-in
    unweighted aggregates, and an iteration returns at most 63 rows per cluster.
    """

    def __init__(self, points: DataFrame) -> None:
        counts = (
            points.where("value IS NOT NULL")
            .groupBy(F.col("value").cast("double").alias("value"))
            .count()
        )
        bit_positions = counts.selectExpr(
            "*", "explode(sequence(0, length(bin(count)) - 1)) AS digit"
        )
        snapshot = store(
            bit_positions.where("getbit(count, digit) = 1").selectExpr(
                "value", "shiftleft(1L, digit) AS weight"
            )
        )
        self.frame = snapshot.frame.coalesce(
            settings.estimate_partitions(points.sparkSession, snapshot.rows)
        )
        self._summaries = [
            F.count("*").alias("values"),
            F.sum("value").alias("total"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        ]

    def update(self, centroid_sets: Sequence[Sequence[float]]) -> list[list[Cluster]]:
        """Run one iteration for each set of centroids, all in a single pass."""
        if not centroid_sets:
            return []
        cid_columns = [nearest_index("value", centroids) for centroids in centroid_sets]
        assigned = self.frame.select(
            "*", F.posexplode(F.array(*cid_columns)).alias("run", "cid")
        )
        stats = assigned.groupBy("run", "cid", "weight").agg(*self._summaries)
        partials = defaultdict(list)
        for row in sorted(stats.collect()):
            partials[row.run, row.cid].append(row)
        return [
            [
                _merge_cluster_stats(cid, float(previous), partials[run, cid])
                for cid, previous in enumerate(centroids)
            ]
            for run, centroids in enumerate(centroid_sets)
        ]


def get_centroids(clusters: Iterable[Cluster]) -> list[float]:
    """Return the updated centroids from an iteration's clusters."""
    return [cluster.centroid for cluster in clusters]


def clusters_repeat(history: History) -> bool:
    """Stop once cluster assignments repeat. Clusters are contiguous ranges, so equal sizes imply equal assignments."""
    *earlier_sizes, latest_sizes = (
        [cluster.size for cluster in clusters] for clusters in history
    )
    return latest_sizes in earlier_sizes


def error_repeats(history: History) -> bool:
    """Stop once the total SSE is unchanged or cluster assignments repeat.

    Each cluster's SSE is truncated to three decimal places. The total before the first iteration is 0.
    """
    sse_totals = [
        0,
        *(
            sum(cluster.sse * 1000 // 1 for cluster in clusters)
            for clusters in history[-2:]
        ),
    ]
    return sse_totals[-1] == sse_totals[-2] or clusters_repeat(history)


def is_finished(
    history: History, max_iterations: int | None, stop: StopRule = error_repeats
) -> bool:
    """Whether a run has reached ``max_iterations`` or met its stopping criterion."""
    return bool(history) and (len(history) == max_iterations or stop(history))


def init_centroids(seeds: Iterable[float]) -> list[float]:
    """Return the distinct seeds in ascending order. At least one seed is required."""
    centroids = sorted(set(map(float, seeds)))
    if not centroids:
        raise ValueError("there are no starting centroids")
    return centroids


def run_kmeans_batch(
    points: DataFrame,
    seed_sets: Sequence[Iterable[float]],
    max_iterations: int | None = 10,
    stop: StopRule = error_repeats,
) -> list[History]:
    """Run k-means from each set of seeds. The runs share each scan, so a batch costs about as much as one run."""
    initial_centroids = [init_centroids(seeds) for seeds in seed_sets]
    histogram = ValueHistogram(points)
    histories: list[History] = [[] for _ in initial_centroids]
    while active_runs := [
        run
        for run, history in enumerate(histories)
        if not is_finished(history, max_iterations, stop)
    ]:
        centroid_sets = [
            (
                get_centroids(histories[run][-1])
                if histories[run]
                else initial_centroids[run]
            )
            for run in active_runs
        ]
        for run, clusters in zip(
            active_runs, histogram.update(centroid_sets), strict=True
        ):
            histories[run].append(clusters)
    return histories


def kmeans(
    points: DataFrame,
    seeds: Iterable[float],
    max_iterations: int | None = 10,
    stop: StopRule = error_repeats,
) -> History:
    """Run k-means until ``stop`` holds or ``max_iterations`` (None for no limit); return each iteration's clusters."""
    return run_kmeans_batch(points, [seeds], max_iterations, stop)[0]


def history_to_df(spark: SparkSession, history: History) -> DataFrame:
    """Convert a run's history to ``(iteration, cid, centroid, previous, size, sse, low, high)``; iterations start at 1."""
    rows = [
        (iteration, *cluster)
        for iteration, clusters in enumerate(history, 1)
        for cluster in clusters
    ]
    return create_local_df(spark, rows, f"iteration int, {CLUSTER_SCHEMA}")


def label_points(points: DataFrame, clusters: Sequence[Cluster]) -> DataFrame:
    """Add the ``cid`` assigned to each point in an iteration, and that cluster's updated ``centroid``."""
    assigned = assign_clusters(points, [cluster.previous for cluster in clusters])
    return assigned.withColumn("centroid", F.get(F.lit(get_centroids(clusters)), "cid"))


def compare_initializations(
    points: DataFrame,
    seed_sets: Mapping[str, Sequence[float]],
    max_iterations: int = 10,
) -> DataFrame:
    """Return ``(start, k, iterations, empty_clusters, sse)``: the final k-means metrics for each named set of seeds."""
    rows = []
    for name, history in zip(
        seed_sets,
        run_kmeans_batch(points, list(seed_sets.values()), max_iterations),
        strict=True,
    ):
        final_clusters = history[-1]
        num_empty = sum(cluster.size == 0 for cluster in final_clusters)
        rows.append(
            (
                name,
                len(final_clusters),
                len(history),
                num_empty,
                sum(cluster.sse for cluster in final_clusters),
            )
        )
    return create_local_df(
        points.sparkSession,
        rows,
        "start string, k int, iterations int, empty_clusters int, sse double",
    )
