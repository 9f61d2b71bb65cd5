"""Follower counts and other degree statistics.

Per-account aggregations combine map-side, so even the largest account shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followgraph.operators.edges import drop_null_edges, edge_endpoints, neighbor_pairs
from followgraph.operators.top import top_k
from followgraph.plans.skew import aggregate_high_cardinality


def follower_counts(edges: DataFrame) -> DataFrame:
    """Return ``(id, followers)``: the in-degree of each followed account, including duplicates and self-loops."""
    return (
        drop_null_edges(edges)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count("*").alias("followers"))
    )


def edge_counts(edges: DataFrame) -> DataFrame:
    """Return ``(id, in_edges, out_edges)`` for every account, including duplicates and self-loops."""
    endpoints = drop_null_edges(edges).selectExpr(
        "stack(2, src, 0, 1, dst, 1, 0) AS (id, incoming, outgoing)"
    )
    return endpoints.groupBy("id").agg(
        F.sum("incoming").alias("in_edges"), F.sum("outgoing").alias("out_edges")
    )


def top_followed(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return ``(id, place, followers, share)``: the ``k`` most followed accounts and their share of all edges."""
    counts = follower_counts(edges)
    share = F.col("followers") / counts.agg(F.sum("followers")).scalar()
    return top_k(counts, "followers", k).select(
        "id", "place", "followers", share.alias("share")
    )


def account_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, followers, followees, mutuals, follow_back_rate)``, ignoring duplicates and self-loops."""
    counts = aggregate_high_cardinality(
        neighbor_pairs(edges.where("src <> dst")),
        "id",
        skew_of=edge_endpoints(edges),
        followers="count_if(incoming > 0)",
        followees="count_if(outgoing > 0)",
        mutuals="count_if(incoming > 0 AND outgoing > 0)",
    )
    return counts.withColumn("follow_back_rate", F.try_divide("mutuals", "followers"))


def follower_distribution(edges: DataFrame) -> DataFrame:
    """Return ``(followers, accounts, accounts_at_least, edge_share_at_least)`` per follower count, including 0.

    Running totals are partitioned into bands by the bit length of the follower count. Each band receives the
    totals of the higher bands as extra rows, so no single task processes the whole histogram.
    """
    histogram = (
        edge_counts(edges)
        .groupBy(F.col("in_edges").alias("followers"))
        .agg(F.count("*").alias("accounts"), F.sum("in_edges").alias("edges"))
        .withColumn("band", F.length(F.bin("followers")))
    )
    higher_band_totals = (
        histogram.groupBy("band")
        .agg(F.sum("accounts").alias("accounts"), F.sum("edges").alias("edges"))
        .selectExpr(
            "NULL AS followers",
            "accounts",
            "edges",
            "explode(sequence(0, band - 1)) AS band",
        )
    )
    total_edges = histogram.agg(F.sum("edges")).scalar()
    cumulative_window = Window.partitionBy("band").orderBy(
        F.desc_nulls_first("followers")
    )
    return (
        histogram.unionByName(higher_band_totals)
        .select(
            "followers",
            "accounts",
            F.sum("accounts").over(cumulative_window).alias("accounts_at_least"),
            (F.sum("edges").over(cumulative_window) / total_edges).alias(
                "edge_share_at_least"
            ),
        )
        .where("followers IS NOT NULL")
    )


def graph_profile(edges: DataFrame) -> DataFrame:
    """Return a one-row profile of a raw edge table: size, nulls, duplicates, sinks and maximum degrees."""
    # Rows with a null endpoint are grouped under a null id, which the other metrics skip.
    normalized_edges = edges.selectExpr(
        "nvl2(dst, src, NULL) AS src", "nvl2(src, dst, NULL) AS dst"
    )
    pair_counts = aggregate_high_cardinality(
        normalized_edges, "src", "dst", count="count(1)"
    )
    account_stats = (
        pair_counts.selectExpr(
            "stack(2, src, true, dst, false) AS (id, is_src)",
            "count",
            "src = dst AS is_loop",
        )
        .groupBy("id")
        .agg(
            F.expr("sum(if(is_src, count, 0)) AS row_count"),
            F.expr("count_if(is_src AND is_loop) AS self_loops"),
            F.expr("count_if(id IS NOT NULL AND is_src) AS followees"),
            F.expr("count_if(id IS NOT NULL AND NOT is_src) AS followers"),
        )
    )
    metrics = {
        "row_count": "sum(row_count)",
        "null_rows": "sum(row_count) FILTER (WHERE id IS NULL)",
        "repeated_rows": "sum(row_count - followees) FILTER (WHERE id IS NOT NULL)",
        "edges": "sum(followees)",
        "self_loops": "sum(self_loops)",
        "accounts": "count(id)",
        "sinks": "count(id) FILTER (WHERE followees = 0)",
        "unfollowed": "count(id) FILTER (WHERE followers = 0)",
        "max_followers": "max(followers)",
        "max_followees": "max(followees)",
    }
    return account_stats.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in metrics.items())
    )
