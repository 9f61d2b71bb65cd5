"""Reports on reading, validating and writing text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs.edge_files import load_edges
from followgraph.jobs.renumbering import renumber_accounts
from followgraph.operators import crawls, kmeans
from followgraph.operators.degrees import follower_counts
from followgraph.queries import inputs, sql
from followgraph.sources.sinks import write_csv, write_records
from followgraph.sources.tables import read_table, table_path
from followgraph.sources.text import read_centroids, read_lines, read_points


def edge_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl's text files into a typed edge table, quarantining malformed lines."""
    input_dir = inputs.stage_text_table(spark, data_dir, "edge_lines")
    return load_edges(
        spark,
        input_dir,
        inputs.new_output_folder(spark),
        inputs.new_output_folder(spark),
    )


EDGE_SCAN_SQL = f"WITH {sql.CRAWL} SELECT src, dst FROM crawl"


def edge_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl file's lines by parse result and report the first line that would fail a strict load."""
    return crawls.audit_edge_files(read_table(spark, data_dir, "edge_lines"))


EDGE_FILE_AUDIT_SQL = f"""
WITH classified AS (
    SELECT file_name, line_no, CASE
        WHEN {sql.trim_field("line")} = '' THEN 'blank'
        WHEN NOT contains(line, ',') THEN 'short'
        WHEN {sql.parse_bigint(sql.FIELD_1)} IS NOT NULL AND {sql.parse_bigint(sql.FIELD_2)} IS NOT NULL THEN 'edge'
        ELSE 'unreadable' END AS kind
    FROM edge_lines)
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (kind = 'blank') AS blank_count, count(*) FILTER (kind = 'short') AS short_count,
       count(*) FILTER (kind = 'edge') AS edge_count, count(*) FILTER (kind = 'unreadable') AS unreadable_count,
       min(line_no) FILTER (kind IN ('short', 'unreadable')) AS first_bad_line
FROM classified GROUP BY file_name"""


def point_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numeric points from the follower-count text files."""
    return read_points(
        spark, inputs.stage_text_table(spark, data_dir, "count_lines"), on_bad="drop"
    )


POINT_SCAN_SQL = f"WITH {sql.REPORTED_POINTS} SELECT id, value FROM points"


def centroid_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 'stopped' run's centroids from text files and compute their cluster sizes over the reported counts."""
    centroids_dir = inputs.unpack_archive(
        inputs.centroid_lines(spark, data_dir, "stopped")
    )
    centroids = kmeans.collect_centroids(
        read_centroids(spark, centroids_dir, on_bad="drop")
    )
    clusters_df = kmeans.update_centroids(
        inputs.read_reported_counts(spark, data_dir), centroids
    )
    return clusters_df.selectExpr("cid", "previous AS centroid", "size")


CENTROID_SCAN_SQL = f"""
WITH {sql.REPORTED_POINTS}, {sql.kmeans_ctes(sql.stored_seeds_query("stopped"), 1)}
SELECT cid, previous AS centroid, size FROM clusters_1"""


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored graph's follower counts as CSV and return the written lines."""
    output_dir = inputs.new_output_folder(spark)
    write_csv(follower_counts(inputs.read_stored_edges(spark, data_dir)), output_dir)
    return read_lines(spark, output_dir)


CSV_SINK_SQL = f"WITH {sql.STORED_EDGES}, {sql.FOLLOWER_COUNTS} SELECT id || ',' || followers AS line FROM counts"


def record_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored graph's follower counts as tuple-style records and return the written lines."""
    output_dir = inputs.new_output_folder(spark)
    write_records(
        follower_counts(inputs.read_stored_edges(spark, data_dir)), output_dir
    )
    return read_lines(spark, output_dir)


RECORD_SINK_SQL = f"""
WITH {sql.STORED_EDGES}, {sql.FOLLOWER_COUNTS} SELECT '(' || id || ',' || followers || ')' AS line FROM counts"""


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges added or removed in the crawl relative to the stored graph."""
    return crawls.crawl_diff(
        inputs.read_stored_edges(spark, data_dir),
        inputs.read_crawled_edges(spark, data_dir),
    )


CRAWL_DIFF_SQL = f"""
WITH {sql.STORED_EDGES}, {sql.CRAWL}
SELECT * FROM (
    SELECT *, 'added' AS change FROM (FROM crawl EXCEPT FROM edges)
    UNION ALL SELECT *, 'removed' FROM (FROM edges EXCEPT FROM crawl))
WHERE src IN (SELECT src FROM edges INTERSECT SELECT src FROM crawl)"""


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare follower counts in the stored graph with the counts reported on profiles."""
    return crawls.crawl_coverage(
        inputs.read_stored_edges(spark, data_dir),
        inputs.read_reported_counts(spark, data_dir),
    )


CRAWL_COVERAGE_SQL = f"""
WITH {sql.SIMPLE_EDGES}, {sql.FOLLOWER_COUNTS}, {sql.REPORTED_POINTS}
SELECT id, reported, coalesce(followers, 0) AS crawled, CASE WHEN reported >= 1 THEN crawled / reported END AS coverage
FROM (SELECT id, max(value) AS reported FROM points GROUP BY id) FULL JOIN counts USING (id)"""


def renumber_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored graph and the crawl into one text edge list, mapping ids to consecutive integers."""
    edges_path = table_path(data_dir, "follow_edges")
    crawl_dir = inputs.stage_text_table(spark, data_dir, "edge_lines")
    return renumber_accounts(
        spark,
        edges_path,
        crawl_dir,
        inputs.new_output_folder(spark),
        inputs.new_output_folder(spark),
        "drop",
    )


RENUMBER_ACCOUNTS_JOB_SQL = f"""
WITH {sql.STORED_EDGES}, {sql.CRAWL}, every_edge AS (SELECT *, 0 AS batch FROM edges UNION SELECT *, 1 FROM crawl),
numbers AS (
    SELECT id, row_number() OVER (ORDER BY min(batch), id) AS number
    FROM (SELECT unnest([src, dst]) AS id, batch FROM every_edge) GROUP BY id)
SELECT DISTINCT src, dst, x.number AS src_no, y.number AS dst_no
FROM every_edge JOIN numbers x ON x.id = src JOIN numbers y ON y.id = dst"""
