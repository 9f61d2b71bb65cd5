"""Account tiers by follower count, and the distribution of follows and PageRank across tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followgraph.functions.named import named_columns
from followgraph.functions.nearest import nearest_index
from followgraph.operators.degrees import follower_counts
from followgraph.operators.edges import drop_null_edges, count_edge_copies
from followgraph.operators.events import (
    compare_with_changes,
    latest_changes_from_events,
)
from followgraph.operators.kmeans import (
    get_centroids,
    clusters_repeat,
    kmeans,
    label_points,
)
from followgraph.operators.pagerank import pagerank
from followgraph.plans.skew import join_to_endpoints
from followgraph.plans.snapshot import Snapshot, store

DEFAULT_SEEDS = (1.0, 50.0, 200.0, 600.0)
UNFOLLOWED_TIER = -1


def follower_points(edges: DataFrame) -> DataFrame:
    """Return each followed account's follower count as a k-means point ``(id, value)``."""
    return follower_counts(edges).selectExpr("id", "double(followers) AS value")


def follower_tiers(
    edges: DataFrame, seeds: Sequence[float] = DEFAULT_SEEDS, max_iterations: int = 10
) -> Snapshot:
    """Return ``(id, followers, tier)``: each followed account's cluster assignment in the final k-means iteration."""
    points = store(follower_points(edges))
    clusters = kmeans(points.frame, seeds, max_iterations, stop=clusters_repeat)[-1]
    labeled = label_points(points.frame, clusters)
    return points.derive(
        labeled.selectExpr("id", "bigint(value) AS followers", "cid AS tier")
    )


def tier_follow_matrix(
    edges: DataFrame, seeds: Sequence[float] = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``(src_tier, dst_tier, edges, share)``: each tier pair's edge count and share of the source tier's total."""
    tiers = follower_tiers(edges, seeds).select("id", "tier")
    # Pre-aggregate duplicate edges only when the join requires a shuffle anyway.
    weighted = (
        drop_null_edges(edges).selectExpr("*", "1L AS copies")
        if tiers.fits_broadcast
        else count_edge_copies(edges)
    )
    with_tiers = join_to_endpoints(weighted, tiers, "left", skew_of=edges).fillna(
        UNFOLLOWED_TIER, ["src_tier", "dst_tier"]
    )
    edge_counts = with_tiers.groupBy("src_tier", "dst_tier").agg(
        F.sum("copies").alias("edges")
    )
    return edge_counts.withColumn(
        "share", F.col("edges") / F.sum("edges").over(Window.partitionBy("src_tier"))
    )


def tier_rank_profile(
    edges: DataFrame, seeds: Sequence[float] = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``(tier, accounts, followers, total_rank)``: account, follower and PageRank totals per tier."""
    accounts = pagerank(edges).join(follower_tiers(edges, seeds).frame, "id", "left")
    return (
        accounts.fillna({"tier": UNFOLLOWED_TIER, "followers": 0})
        .groupBy("tier")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("followers").alias("followers"),
            F.sum("pr").alias("total_rank"),
        )
    )


def tier_transitions(
    edges: DataFrame, events: DataFrame, seeds: Sequence[float] = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``(old_tier, new_tier, accounts, net_followers)``: the tier transition matrix after applying ``events``.

    Tiers are fitted on the distinct follower counts in ``edges`` and then held fixed. Accounts with zero followers
    both before and after the events are excluded.
    """
    pairs = compare_with_changes(edges, latest_changes_from_events(events)).where(
        "in_old OR in_new"
    )
    counts = store(
        pairs.groupBy("dst").agg(
            *named_columns(old="count_if(in_old)", new="count_if(in_new)")
        )
    ).frame
    clusters = kmeans(
        counts.where("old > 0").selectExpr("old AS value"), seeds, stop=clusters_repeat
    )[-1]
    tier_columns = [
        F.when(
            F.col(count_column) > 0,
            nearest_index(count_column, get_centroids(clusters)),
        ).otherwise(UNFOLLOWED_TIER)
        for count_column in ("old", "new")
    ]
    transitions = counts.select(*tier_columns, F.expr("new - old")).toDF(
        "old_tier", "new_tier", "net"
    )
    return transitions.groupBy("old_tier", "new_tier").agg(
        *named_columns(accounts="count(1)", net_followers="sum(net)")
    )
