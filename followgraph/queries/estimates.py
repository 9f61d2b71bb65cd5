"""Approximate reports that trade a small, known error for a much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.operators import reach, sketches, triangles
from followgraph.queries import inputs, sql
from followgraph.sources.sinks import write_table


def approx_distinct_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct followers per account by merging persisted sketches of the stored graph and the crawl."""
    stored_sketches, crawled_sketches = (
        write_table(sketches.follower_sketches(edges), inputs.new_output_folder(spark))
        for edges in (
            inputs.read_stored_edges(spark, data_dir),
            inputs.read_crawled_edges(spark, data_dir),
        )
    )
    return sketches.combine_follower_sketches(stored_sketches.union(crawled_sketches))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the reported follower counts, for example to choose initial centroids."""
    return sketches.value_quantiles(inputs.read_reported_counts(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters that would skew a join: accounts that are the source or destination of at least 1/500 of edges."""
    return sketches.find_heavy_hitters(inputs.read_stored_edges(spark, data_dir))


APPROX_HEAVY_ACCOUNTS_SQL = f"""
WITH {sql.STORED_EDGES}
SELECT side, id, count(*) AS edges
FROM (SELECT 'src' AS side, src AS id FROM edges UNION ALL SELECT 'dst', dst FROM edges)
GROUP BY side, id HAVING count(*) * 500 >= (SELECT count(*) FROM edges)"""


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of directed triangles by sampling paths."""
    return triangles.estimate_triangle_count(inputs.read_stored_edges(spark, data_dir))


def approx_three_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts reachable within three hops of each account."""
    return reach.approximate_reach(inputs.read_stored_edges(spark, data_dir), hops=3)


def approx_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the graph's hop plot: the number of account pairs within each distance from 1 to 10 hops."""
    return reach.approximate_hop_plot(inputs.read_stored_edges(spark, data_dir))
