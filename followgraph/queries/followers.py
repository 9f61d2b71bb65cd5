"""Follower reports: counts, adjacency lists and audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.functions.fields import field
from followgraph.functions.records import strip_record_brackets
from followgraph.jobs import edge_files
from followgraph.operators import adjacency, audiences, degrees
from followgraph.queries import inputs, sql
from followgraph.sources.text import read_lines


def follower_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers per account from the crawl's text files and write the counts as text."""
    input_dir = inputs.stage_text_table(spark, data_dir, "edge_lines")
    return edge_files.count_followers(
        spark, input_dir, inputs.new_output_folder(spark), on_bad="drop"
    )


FOLLOWER_COUNT_JOB_SQL = (
    f"WITH {sql.CRAWLED_EDGES}, {sql.FOLLOWER_COUNTS} SELECT id, followers FROM counts"
)


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored graph's follower counts with their exported lines in both record styles."""
    output_dirs = {style: inputs.new_output_folder(spark) for style in ("tuple", "row")}
    edge_files.export_follower_counts(
        inputs.read_stored_edges(spark, data_dir), output_dirs
    )

    def read_export(style: str) -> DataFrame:
        fields = [
            field(strip_record_brackets(F.col("line"), style), position).cast("bigint")
            for position in (1, 2)
        ]
        return (
            read_lines(spark, output_dirs[style])
            .select(*fields, "line")
            .toDF("id", "followers", f"{style}_line")
        )

    return read_export("tuple").join(read_export("row").drop("followers"), "id")


FOLLOWER_COUNTS_SQL = f"""
WITH {sql.STORED_EDGES}, {sql.FOLLOWER_COUNTS}
SELECT id, followers, printf('(%d,%d)', id, followers) AS tuple_line, printf('[%d,%d]', id, followers) AS row_line
FROM counts"""


def top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by follower count."""
    return degrees.top_followed(inputs.read_stored_edges(spark, data_dir))


TOP_FOLLOWED_SQL = f"""
WITH {sql.STORED_EDGES}, {sql.FOLLOWER_COUNTS}
SELECT id, row_number() OVER (ORDER BY followers DESC, id)::INT AS place, followers,
       followers / (SELECT count(*) FROM edges) AS share
FROM counts QUALIFY place <= 100"""


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct followers, followees and mutual follows per account."""
    return degrees.account_degrees(inputs.read_stored_edges(spark, data_dir))


ACCOUNT_DEGREES_SQL = f"""
WITH {sql.SIMPLE_EDGES}, ends AS (
    SELECT dst AS id, 'follower' AS role FROM edges
    UNION ALL SELECT src, 'followee' FROM edges
    UNION ALL SELECT src, 'mutual' FROM (FROM edges INTERSECT SELECT dst, src FROM edges))
SELECT id, count(*) FILTER (role = 'follower') AS followers, count(*) FILTER (role = 'followee') AS followees,
       count(*) FILTER (role = 'mutual') AS mutuals, mutuals / nullif(followers, 0) AS follow_back_rate
FROM ends GROUP BY id"""


def follower_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follower count distribution and the cumulative edge share of the most followed accounts."""
    return degrees.follower_distribution(inputs.read_stored_edges(spark, data_dir))


FOLLOWER_DISTRIBUTION_SQL = f"""
WITH {sql.STORED_EDGES}, {sql.ACCOUNTS}, {sql.FOLLOWER_COUNTS}
SELECT followers, count(*) AS accounts, sum(count(*)) OVER higher::BIGINT AS accounts_at_least,
       sum(sum(followers)) OVER higher / (SELECT count(*) FROM edges) AS edge_share_at_least
FROM (SELECT coalesce(followers, 0) AS followers FROM accounts LEFT JOIN counts USING (id))
GROUP BY followers WINDOW higher AS (ORDER BY followers DESC)"""


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's list of followees as a flat text line."""
    return edge_files.export_adjacency_lists(
        inputs.read_stored_edges(spark, data_dir), inputs.new_output_folder(spark)
    )


ADJACENCY_LISTS_SQL = f"""
WITH {sql.STORED_EDGES}, {sql.ACCOUNTS}
SELECT id, count(dst) AS degree, coalesce(string_agg(dst, ',' ORDER BY dst), '') AS neighbors
FROM accounts LEFT JOIN edges ON src = id GROUP BY id"""


def follower_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each account's followers, 1000 per page, so that an audience of any size can be exported."""
    return adjacency.paginate_followers(inputs.read_stored_edges(spark, data_dir))


FOLLOWER_PAGES_SQL = f"""
WITH {sql.SIMPLE_EDGES}
SELECT dst AS id, page, count(*)::INT AS size, string_agg(src, ',' ORDER BY src) AS followers
FROM (SELECT *, ((row_number() OVER (PARTITION BY dst ORDER BY src) + 999) // 1000)::INT AS page FROM edges)
GROUP BY dst, page"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise audience overlap for the 100 most followed accounts."""
    return audiences.audience_overlap(inputs.read_stored_edges(spark, data_dir))


_SHARED_FOLLOWERS = """fans AS (SELECT * FROM edges WHERE dst IN (SELECT id FROM chosen)),
common AS (
    SELECT x.dst AS a, y.dst AS b, count(*) AS shared
    FROM fans x JOIN fans y ON x.src = y.src AND x.dst < y.dst GROUP BY ALL)"""

AUDIENCE_OVERLAP_SQL = f"""
WITH {sql.SIMPLE_EDGES}, {sql.FOLLOWER_COUNTS},
chosen AS (FROM counts ORDER BY followers DESC, id LIMIT 100), {_SHARED_FOLLOWERS}
SELECT x.id AS a, y.id AS b, coalesce(common.shared, 0) AS shared,
       coalesce(common.shared / (x.followers + y.followers - common.shared), 0) AS jaccard
FROM chosen x JOIN chosen y ON x.id < y.id LEFT JOIN common ON common.a = x.id AND common.b = y.id"""


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose follower sets have high Jaccard similarity, e.g. accounts that bought followers."""
    return audiences.find_similar_audiences(inputs.read_stored_edges(spark, data_dir))


SIMILAR_AUDIENCES_SQL = f"""
WITH {sql.SIMPLE_EDGES}, {sql.FOLLOWER_COUNTS}, chosen AS (FROM counts WHERE followers >= 10), {_SHARED_FOLLOWERS}
SELECT a, b, shared, shared / (x.followers + y.followers - shared) AS jaccard
FROM common JOIN chosen x ON x.id = a JOIN chosen y ON y.id = b WHERE jaccard >= 0.5"""
