"""Reports on two-hop paths and triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs import motifs
from followgraph.operators import paths, triads, triangles
from followgraph.queries import inputs, sql

_OPEN_PATHS = (
    f"{sql.PATHS}, open_paths AS (SELECT DISTINCT * FROM paths WHERE src <> dst)"
)
_CLOSINGS = "(SELECT count(*) FROM open_paths p JOIN edges e ON e.src = p.dst AND e.dst = p.src)"
_CLOSED_PATHS = "(SELECT count(*) FROM paths p SEMI JOIN edges e ON e.src = p.dst AND e.dst = p.src)"


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all two-hop paths in the stored graph, including duplicates and paths that return to their source."""
    return paths.two_hop_paths(inputs.read_stored_edges(spark, data_dir))


TWO_HOP_PATHS_SQL = f"WITH {sql.STORED_EDGES}, {sql.PATHS} SELECT * FROM paths"


def two_hop_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all two-hop paths in the crawl's text files and write them as text."""
    input_dir = inputs.stage_text_table(spark, data_dir, "edge_lines")
    return motifs.list_two_hop_paths(
        spark, input_dir, inputs.new_output_folder(spark), on_bad="drop"
    )


TWO_HOP_PATHS_JOB_SQL = f"WITH {sql.CRAWLED_EDGES}, {sql.PATHS} SELECT * FROM paths"


def open_two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct two-hop paths that do not return to their source."""
    return paths.open_two_hop_paths(inputs.read_stored_edges(spark, data_dir))


OPEN_TWO_HOP_PATHS_SQL = (
    f"WITH {sql.STORED_EDGES}, {_OPEN_PATHS} SELECT * FROM open_paths"
)


def two_hop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths through each account, to size a two-hop job before running it."""
    return paths.two_hop_load(inputs.read_stored_edges(spark, data_dir))


TWO_HOP_LOAD_SQL = f"""
WITH {sql.STORED_EDGES}, {_OPEN_PATHS}
SELECT id, in_edges, out_edges, in_edges * out_edges AS paths, coalesce(n, 0) AS open_paths
FROM (SELECT dst AS id, count(*) AS in_edges FROM edges GROUP BY dst)
JOIN (SELECT src AS id, count(*) AS out_edges FROM edges GROUP BY src) USING (id)
LEFT JOIN (SELECT mid AS id, count(*) AS n FROM open_paths GROUP BY mid) USING (id)"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five follow suggestions per account, ranked by how many of its followees follow them."""
    return paths.follow_suggestions(inputs.read_stored_edges(spark, data_dir))


FOLLOW_SUGGESTIONS_SQL = f"""
WITH {sql.SIMPLE_EDGES}, {sql.PATHS}
SELECT src AS id, row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst)::INT AS place,
       dst AS candidate, count(*) AS via
FROM paths ANTI JOIN edges USING (src, dst) WHERE src <> dst GROUP BY src, dst QUALIFY place <= 5"""


def two_hop_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct accounts that each account reaches through its followers and their followers."""
    return paths.two_hop_audience(inputs.read_stored_edges(spark, data_dir))


TWO_HOP_AUDIENCE_SQL = f"""
WITH {sql.SIMPLE_EDGES}, {sql.PATHS}, {sql.FOLLOWER_COUNTS}
SELECT id, followers AS direct, count(*) - followers AS indirect, count(*) AS audience
FROM (FROM edges UNION SELECT src, dst FROM paths WHERE src <> dst) JOIN counts ON id = dst GROUP BY id, followers"""


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct directed triangles, ignoring duplicate edges and self-loops."""
    return triangles.count_triangles(inputs.read_stored_edges(spark, data_dir))


TRIANGLE_COUNT_SQL = f"WITH {sql.SIMPLE_EDGES}, {sql.TRIANGLES} SELECT count(*) AS triangles FROM triangles"


def triangle_count_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles using shuffle joins. Duplicate closing edges are counted separately."""
    return triangles.count_triangles(
        inputs.read_stored_edges(spark, data_dir), "closing_edges", "shuffle"
    )


TRIANGLE_COUNT_SHUFFLE_SQL = (
    f"WITH {sql.STORED_EDGES}, {_OPEN_PATHS} SELECT {_CLOSINGS} // 3 AS triangles"
)


def triangle_count_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles, broadcasting the edge table if small enough. Duplicate closed paths are counted separately."""
    return triangles.count_triangles(
        inputs.read_stored_edges(spark, data_dir), "closed_paths", "broadcast"
    )


TRIANGLE_COUNT_BROADCAST_SQL = (
    f"WITH {sql.STORED_EDGES}, {sql.PATHS} SELECT {_CLOSED_PATHS} // 3 AS triangles"
)


def triangle_closing_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in the crawl by writing its open paths and joining them to their closing edges."""
    input_dir = inputs.stage_text_table(spark, data_dir, "edge_lines")
    paths_dir = inputs.new_output_folder(spark)
    output_dir = inputs.new_output_folder(spark)
    return motifs.count_closing_edges(
        spark, input_dir, paths_dir, output_dir, on_bad="drop"
    )


TRIANGLE_CLOSING_EDGES_JOB_SQL = f"""
WITH {sql.CRAWLED_EDGES}, {_OPEN_PATHS}
SELECT *, closings // 3 AS triangles FROM (SELECT count(*) AS open_paths, {_CLOSINGS} AS closings FROM open_paths)"""


def triangle_closed_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in the crawl from the two-hop paths whose destination follows their source."""
    input_dir = inputs.stage_text_table(spark, data_dir, "edge_lines")
    return motifs.count_closed_paths(
        spark, input_dir, inputs.new_output_folder(spark), on_bad="drop"
    )


TRIANGLE_CLOSED_PATHS_JOB_SQL = f"""
WITH {sql.CRAWLED_EDGES}, {sql.PATHS}
SELECT *, closed_paths // 3 AS triangles FROM (SELECT {_CLOSED_PATHS} AS closed_paths)"""


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all distinct directed triangles."""
    return triangles.list_triangles(inputs.read_stored_edges(spark, data_dir))


TRIANGLE_LIST_SQL = f"WITH {sql.SIMPLE_EDGES}, {sql.TRIANGLES} SELECT * FROM triangles"


def account_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's triangle count and the closure rate of the two-hop paths through it."""
    return triangles.account_triangles(inputs.read_stored_edges(spark, data_dir))


ACCOUNT_TRIANGLES_SQL = f"""
WITH {sql.SIMPLE_EDGES}, {sql.ACCOUNTS}, {_OPEN_PATHS}
SELECT id, count(mid) AS open_paths, count(e.src) AS triangles, count(e.src) / nullif(count(mid), 0) AS closure
FROM accounts LEFT JOIN open_paths p ON mid = id LEFT JOIN edges e ON e.src = p.dst AND e.dst = p.src GROUP BY id"""


def edge_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges in directed triangles with their triangle counts, as a measure of tie strength."""
    return triangles.edge_triangles(inputs.read_stored_edges(spark, data_dir))


EDGE_TRIANGLES_SQL = f"""
WITH {sql.SIMPLE_EDGES}, {sql.PATHS}
SELECT e.src, e.dst, count(*) AS triangles FROM edges e JOIN paths p ON p.src = e.dst AND p.dst = e.src GROUP BY ALL"""


def id_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare edge, path and triangle counts at id upper bounds of 99, 1000 and 10000 with the full graph."""
    return triangles.id_bound_sweep(inputs.read_stored_edges(spark, data_dir))


def _bounded_totals_sql(name: str, condition: str) -> str:
    return f"""(
WITH edges AS (SELECT * FROM follow_edges WHERE src {condition} AND dst {condition}),
{sql.ACCOUNTS}, {sql.PATHS}, {sql.TRIANGLES}
SELECT '{name}' AS id_bound, (SELECT count(*) FROM edges) AS edges, (SELECT count(*) FROM accounts) AS accounts,
       (SELECT count(*) FROM paths) AS paths, (SELECT count(*) FROM triangles) AS triangles)"""


ID_BOUND_SWEEP_SQL = " UNION ALL ".join(
    [
        *(
            _bounded_totals_sql(bound, f"<= {bound}")
            for bound in ("99", "1000", "10000")
        ),
        _bounded_totals_sql("none", "NOTNULL"),
    ]
)


def triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each of the 13 connected triad types."""
    return triads.triad_census(inputs.read_stored_edges(spark, data_dir))
