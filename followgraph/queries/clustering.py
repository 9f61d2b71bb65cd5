"""Reports on k-means clusters of follower counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs import clustering as jobs
from followgraph.operators import kmeans as lloyd
from followgraph.operators import tiers
from followgraph.queries import inputs, sql
from followgraph.sources.tables import read_table
from followgraph.sources.text import parse_centroids

_TIER_SEEDS = sql.literal_seeds_query(tiers.DEFAULT_SEEDS)
_FIRST_ITERATION = (
    f"{sql.STORED_EDGES}, {sql.FOLLOWER_POINTS}, {sql.kmeans_ctes(_TIER_SEEDS, 1)}"
)
_TIERS = f"""{sql.STORED_EDGES}, {sql.ACCOUNTS}, {sql.FOLLOWER_POINTS}, {sql.kmeans_ctes(_TIER_SEEDS, 10)},
tiers AS (
    SELECT id, coalesce(cid, -1) AS tier, coalesce(value, 0) AS followers
    FROM accounts LEFT JOIN (points JOIN nearest_10 USING (value)) USING (id))"""


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each followed account to the tier whose initial centroid is nearest to its follower count."""
    return lloyd.assign_clusters(
        tiers.follower_points(inputs.read_stored_edges(spark, data_dir)),
        tiers.DEFAULT_SEEDS,
    )


KMEANS_ASSIGN_SQL = f"WITH {_FIRST_ITERATION} SELECT id, value, cid FROM points JOIN nearest_1 USING (value)"


def kmeans_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum of squared errors (SSE) per tier for the initial cluster assignment."""
    return lloyd.cluster_sse(kmeans_assign(spark, data_dir)).select("cid", "sse")


KMEANS_SSE_SQL = (
    f"WITH {_FIRST_ITERATION} SELECT cid, sse FROM clusters_1 WHERE size > 0"
)


def kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means, sizes and SSE after one k-means iteration on the reported counts from the 'fine' centroids."""
    centroids = inputs.read_named_centroids(spark, data_dir, "fine")
    return lloyd.update_centroids(
        inputs.read_reported_counts(spark, data_dir), centroids
    )


KMEANS_UPDATE_SQL = f"""
WITH {sql.REPORTED_POINTS}, {sql.kmeans_ctes(sql.stored_seeds_query("fine"), 1)}
SELECT cid, previous, size, centroid, sse FROM clusters_1"""


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the stored graph's follower counts and return the iteration history."""
    history = lloyd.kmeans(
        tiers.follower_points(inputs.read_stored_edges(spark, data_dir)),
        tiers.DEFAULT_SEEDS,
    )
    return lloyd.history_to_df(spark, history).drop("low", "high")


KMEANS_SQL = f"""
WITH {sql.STORED_EDGES}, {sql.FOLLOWER_POINTS}, {sql.cluster_history_ctes(_TIER_SEEDS)}
SELECT iteration, cid, centroid, previous, size, sse FROM history"""


def kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run restartable k-means on the count files from the 'standard' centroids and return the iteration history."""
    input_path = inputs.stage_text_table(spark, data_dir, "count_lines")
    prefix = f"{inputs.new_output_folder(spark)}/centroids"
    inputs.unpack_archive(
        inputs.centroid_lines(spark, data_dir, "standard"), f"{prefix}0"
    )
    return jobs.cluster_counts(spark, input_path, prefix, on_bad="drop").drop(
        "low", "high"
    )


KMEANS_JOB_SQL = f"""
WITH {sql.REPORTED_POINTS}, {sql.cluster_history_ctes(sql.stored_seeds_query("standard"))}
SELECT iteration, cid, centroid, previous, size, sse FROM history"""


def follower_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from crawl text files to follower-count files to account tiers."""
    input_path = inputs.stage_text_table(spark, data_dir, "edge_lines")
    output_dir = inputs.new_output_folder(spark)
    clusters = jobs.cluster_followers(
        spark,
        input_path,
        f"{output_dir}/counts",
        f"{output_dir}/centroids",
        on_bad="drop",
    )
    return clusters.selectExpr(
        "cid", "centroid", "size", "sse", "bigint(low) AS low", "bigint(high) AS high"
    )


FOLLOWER_CLUSTERS_JOB_SQL = f"""
WITH {sql.CRAWLED_EDGES}, {sql.FOLLOWER_POINTS}, {sql.cluster_history_ctes(_TIER_SEEDS)}
SELECT cid, centroid, size, sse, low::BIGINT AS low, high::BIGINT AS high FROM history WHERE iteration = last"""


def kmeans_start_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means results on the reported counts across all stored sets of initial centroids."""
    seeds = parse_centroids(
        read_table(spark, data_dir, "centroid_lines"), on_bad="drop", keep=["folder"]
    )
    results = lloyd.compare_initializations(
        inputs.read_reported_counts(spark, data_dir),
        lloyd.collect_centroid_sets(seeds, "folder"),
    )
    return results.toDF("folder", "k", "rounds", "empty_clusters", "sse")


KMEANS_START_COMPARISON_SQL = f"""
WITH {sql.REPORTED_POINTS}, {sql.cluster_history_ctes(sql.stored_seeds_query())}
SELECT folder, count(*)::INT AS k, last AS rounds, count(*) FILTER (size = 0)::INT AS empty_clusters, sum(sse) AS sse
FROM history WHERE iteration = last GROUP BY folder, last"""


def kmeans_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the 'stopped' k-means run and return each reported count with its final cluster."""
    input_path = inputs.stage_text_table(spark, data_dir, "count_lines")
    centroids_path = inputs.unpack_archive(
        inputs.centroid_lines(spark, data_dir, "stopped")
    )
    return jobs.finish_clustering(
        spark,
        input_path,
        centroids_path,
        inputs.new_output_folder(spark),
        on_bad="drop",
    )


def cluster_follow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of edges between each pair of follower-count tiers."""
    return tiers.tier_follow_matrix(inputs.read_stored_edges(spark, data_dir))


CLUSTER_FOLLOW_MATRIX_SQL = f"""
WITH {_TIERS}
SELECT x.tier AS src_tier, y.tier AS dst_tier, count(*) AS edges,
       count(*) / sum(count(*)) OVER (PARTITION BY x.tier) AS share
FROM edges JOIN tiers x ON x.id = src JOIN tiers y ON y.id = dst GROUP BY x.tier, y.tier"""


def cluster_rank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total PageRank of each follower-count tier."""
    return tiers.tier_rank_profile(inputs.read_stored_edges(spark, data_dir))


CLUSTER_RANK_PROFILE_SQL = f"""
WITH {_TIERS}, {sql.pagerank_ctes(10)}
SELECT tier, count(*) AS accounts, sum(followers)::BIGINT AS followers, sum(pr) AS total_rank
FROM tiers JOIN ranks_10 USING (id) GROUP BY tier"""
