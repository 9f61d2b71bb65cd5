"""Bounded-size sketches that approximate distinct counts, quantiles and frequent items far more cheaply than exact jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followgraph.operators.edges import drop_null_edges
from followgraph.sources.tables import create_local_df

DEFAULT_PERMILLES = (100, 250, 500, 750, 900, 990, 999)
# Number of intermediate groups in the two-level merge of per-task frequent-items sketches.
SUMMARY_GROUPS = 256


def follower_sketches(edges: DataFrame, precision: int = 12) -> DataFrame:
    """Return ``(id, sketch)``: a HyperLogLog sketch of each account's followers, of at most ``2**precision`` bytes.

    The default precision gives a standard error of 1.6 percent; small follower counts are nearly exact.
    """
    by_followee = drop_null_edges(edges).groupBy(F.col("dst").alias("id"))
    return by_followee.agg(F.hll_sketch_agg("src", precision).alias("sketch"))


def combine_follower_sketches(sketches: DataFrame) -> DataFrame:
    """Merge each account's sketches and return its estimated distinct follower count as ``(id, followers)``."""
    return sketches.groupBy("id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("followers")
    )


def value_quantiles(
    points: DataFrame,
    permilles: Sequence[int] = DEFAULT_PERMILLES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``(permille, value)``: approximate quantiles with a relative rank error of at most 1/``accuracy``.

    Per-task sketches are merged by tree aggregation, whereas ``percentile_approx`` would send them all to one task.
    """
    quantiles = points.approxQuantile(
        "value", [permille / 1000 for permille in permilles], 1 / accuracy
    )
    rows = zip(permilles, quantiles, strict=True) if quantiles else []
    return create_local_df(points.sparkSession, rows, "permille int, value double")


def find_heavy_hitters(edges: DataFrame, one_in: int = 500) -> DataFrame:
    """Return ``(side, id, edges)`` for accounts that are the 'src', or the 'dst', of at least 1/``one_in`` of edges.

    A frequent-items sketch (Misra and Gries, 1982) yields a bounded candidate list with no false negatives. A second
    scan counts only the candidates, giving exact counts without shuffling a table of all accounts.
    """
    endpoints = drop_null_edges(edges).selectExpr(
        "stack(2, 'src', src, 'dst', dst) AS (side, id)"
    )
    max_tracked = 8 * one_in
    merge_group = F.spark_partition_id() % SUMMARY_GROUPS
    sketches = endpoints.groupBy("side", merge_group).agg(
        F.expr(f"approx_top_k_accumulate(id, {max_tracked}) AS summary")
    )
    merged = sketches.groupBy("side").agg(
        F.expr(f"approx_top_k_combine(summary, {max_tracked}) AS summary")
    )
    candidate_rows = merged.selectExpr(
        "side", f"explode(approx_top_k_estimate(summary, {2 * one_in}).item)", "true"
    ).collect()
    candidates = create_local_df(
        edges.sparkSession, candidate_rows, "side string, id bigint, listed boolean"
    )
    # Group each side's non-candidates under a null id so that the counts sum to the total number of edges.
    counts = (
        endpoints.join(F.broadcast(candidates), ["side", "id"], "left")
        .groupBy("side", F.expr("if(listed, id, NULL) AS id"))
        .agg(F.count("*").alias("edges"))
        .withColumn("all_edges", F.sum("edges").over(Window.partitionBy("side")))
    )
    return counts.where(f"id IS NOT NULL AND edges * {one_in} >= all_edges").drop(
        "all_edges"
    )
