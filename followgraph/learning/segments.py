"""Account segmentation by k-means on follower, followee and mutual follow counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.functions.constants import double_array
from followgraph.operators.degrees import account_degrees
from followgraph.plans import settings
from followgraph.plans.skew import lookup_join
from followgraph.plans.snapshot import store

COUNTS = ("followers", "followees", "mutuals")
AXES = tuple(f"log1p({count})" for count in COUNTS)

Center = tuple[float, ...]


def _squared_distances_sql(centers: Sequence[Center]) -> str:
    """Build a SQL expression for the array of squared distances from a point to each center."""
    centers_sql = ", ".join(map(double_array, centers))
    distance_sql = " + ".join(
        f"pow({axis} - center[{index}], 2)" for index, axis in enumerate(AXES)
    )
    return f"transform(array({centers_sql}), center -> {distance_sql})"


def _nearest_center_index(centers: Sequence[Center]) -> Column:
    return F.expr(
        f"array_min(transform({_squared_distances_sql(centers)}, (distance, i) -> struct(distance AS d, i AS i))).i"
    )


def _add_missing_centers(
    points: DataFrame, centers: Sequence[Center], k: int
) -> list[Center]:
    """Add centers until there are ``k``, each at the point that contributes most to the squared error."""
    centers = list(centers)
    while len(centers) < k:
        error = F.expr(
            f"count * array_min({_squared_distances_sql(centers)})"
            if centers
            else "count"
        )
        centers.append(
            tuple(points.orderBy(error.desc(), *COUNTS).selectExpr(*AXES).first())
        )
    return centers


def _fit_weighted_kmeans(points: DataFrame, k: int, tolerance: float) -> list[Center]:
    """Fit weighted k-means and return the centers once no cluster is empty and assignments have converged.

    MLlib's k-means may leave a cluster empty, and it measures convergence by center movement, not reassigned accounts.
    """
    means = [F.expr(f"sum(count * {axis}) / sum(count)") for axis in AXES]
    prev_centers = None
    centers = _add_missing_centers(points, [], k)
    while True:
        reassigned = F.sum(
            F.when(
                _nearest_center_index(centers)
                != _nearest_center_index(prev_centers or centers),
                F.col("count"),
            ).otherwise(0)
        )
        stats = points.groupBy(_nearest_center_index(centers)).agg(
            F.sum("count").alias("size"), reassigned.alias("moved"), *means
        )
        segments = sorted(stats.collect())
        if prev_centers and sum(row.moved for row in segments) <= tolerance * sum(
            row.size for row in segments
        ):
            return prev_centers
        prev_centers = centers if len(segments) == k else None
        centers = _add_missing_centers(
            points, [tuple(row[-len(AXES) :]) for row in segments], k
        )


def account_segments(
    edges: DataFrame, k: int = 8, tolerance: float = 0.01
) -> DataFrame:
    """Cluster accounts into ``k`` segments by log-scaled counts, returning ``(id, followers, followees, mutuals, segment)``.

    Training runs on the distinct feature vectors, which are far fewer than the accounts. It stops when the fraction
    of accounts closer to another segment's mean than to their own is at most ``tolerance``.
    """
    accounts = store(account_degrees(edges).select("id", *COUNTS)).frame
    points = store(accounts.groupBy(*COUNTS).count())
    if not points.rows:
        return accounts.withColumn("segment", F.lit(0))
    coalesced = points.frame.coalesce(
        settings.estimate_partitions(edges.sparkSession, points.rows)
    )
    segment = _nearest_center_index(
        _fit_weighted_kmeans(coalesced, min(k, points.rows), tolerance)
    ).alias("segment")
    return lookup_join(
        accounts, points.derive(coalesced.select(*COUNTS, segment)), *COUNTS
    ).select("id", *COUNTS, "segment")
