"""Reports on hop distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs import traversal as jobs
from followgraph.jobs.distance_index import DistanceIndex
from followgraph.operators import brokers, multi_source, traversal
from followgraph.queries import inputs, sql
from followgraph.sources.text import MAX_DIST

_LISTED_STARTS = "SELECT DISTINCT id, id, 0 FROM source_accounts"


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's hop distance from account 1 in the stored graph, or null if unreachable."""
    return traversal.shortest_paths(inputs.read_stored_edges(spark, data_dir), source=1)


SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE {sql.STORED_EDGES}, {sql.ACCOUNTS}, {sql.single_source_distance_ctes("reached", 1)}
SELECT id, dist FROM accounts FULL JOIN reached USING (id)"""


def shortest_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance from account 1 in the crawl text files and write the results."""
    input_path = inputs.stage_text_table(spark, data_dir, "edge_lines")
    return jobs.find_shortest_paths(
        spark, input_path, inputs.new_output_folder(spark), source=1, on_bad="drop"
    )


SHORTEST_PATHS_JOB_SQL = f"""
WITH RECURSIVE {sql.CRAWLED_EDGES}, {sql.ACCOUNTS}, {sql.single_source_distance_ctes("reached", 1)}
SELECT id, coalesce(dist, 100000) AS dist FROM accounts FULL JOIN reached USING (id)"""


def bfs_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's BFS status (active, visited or unvisited) after two hops from account 2."""
    return traversal.bfs_state(
        inputs.read_stored_edges(spark, data_dir), hops=2, source=2
    )


BFS_STATE_SQL = f"""
WITH RECURSIVE {sql.STORED_EDGES}, {sql.ACCOUNTS}, {sql.single_source_distance_ctes("reached", 2)}
SELECT id, CASE WHEN dist = 2 THEN 'A' WHEN dist < 2 THEN 'V' ELSE 'U' END AS status, dist
FROM accounts FULL JOIN (FROM reached WHERE dist <= 2) USING (id)"""


def frontier_traversal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a restartable BFS from account 2 over the crawl text files and return the final state."""
    input_path = inputs.stage_text_table(spark, data_dir, "edge_lines")
    return jobs.traverse(
        spark,
        input_path,
        f"{inputs.new_output_folder(spark)}/state",
        source=2,
        on_bad="drop",
    )


FRONTIER_TRAVERSAL_JOB_SQL = f"""
WITH RECURSIVE {sql.CRAWLED_EDGES}, {sql.ACCOUNTS}, {sql.single_source_distance_ctes("reached", 2)}
SELECT id, if(reached.dist IS NULL, 'U', 'V') AS status, coalesce(reached.dist, 10000) AS dist,
       coalesce(string_agg(dst, ',' ORDER BY dst), '') AS neighbors
FROM accounts FULL JOIN reached USING (id) LEFT JOIN edges ON src = id GROUP BY ALL"""


def traversal_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a traversal from state saved in text files and return the final state."""
    state_path = inputs.stage_text_table(spark, data_dir, "state_lines")
    return jobs.resume_traversal(
        spark, state_path, inputs.new_output_folder(spark), on_bad="drop"
    ).drop("neighbors")


TRAVERSAL_RESUME_JOB_SQL = f"""
WITH RECURSIVE parsed AS (
    SELECT {sql.trim_field(sql.FIELD_2)} AS status,
           list_transform(string_split(line, ','), lambda text: {sql.parse_bigint("text")}) AS numbers
    FROM state_lines),
states AS MATERIALIZED (
    SELECT numbers[1] AS id, status, numbers[3] AS dist, numbers[4:] AS neighbors FROM parsed
    WHERE status IN ('A', 'V', 'U') AND list_count(numbers) = len(numbers) - 1
        AND numbers[3] BETWEEN 0 AND {MAX_DIST}),
edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM states),
{sql.distances("reached", "SELECT 0, id, min(dist)::INT FROM states WHERE status <> 'U' GROUP BY id")}
SELECT id, if(reached.dist IS NULL, 'U', 'V') AS status, coalesce(reached.dist, 10000) AS dist
FROM (SELECT id FROM states UNION SELECT dst FROM edges) LEFT JOIN reached USING (id)"""


def sampled_traversal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 source accounts from the crawl text files and report the reach of each."""
    input_path = inputs.stage_text_table(spark, data_dir, "edge_lines")
    output_dir = inputs.new_output_folder(spark)
    output_paths = (
        f"{output_dir}/{name}" for name in ("sources", "lists", "distances")
    )
    return jobs.traverse_from_sample(
        spark, input_path, *output_paths, rate=0.3, size=20, seed=42, on_bad="drop"
    )


def shortest_path_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shortest path from account 1 to each reachable account."""
    return traversal.shortest_path_routes(
        inputs.read_stored_edges(spark, data_dir), source=1
    )


SHORTEST_PATH_ROUTES_SQL = f"""
WITH RECURSIVE {sql.STORED_EDGES}, {sql.single_source_distance_ctes("reached", 1)},
tree AS MATERIALIZED (
    SELECT dst AS id, far.dist, min(src) AS parent
    FROM edges JOIN reached near ON near.id = src JOIN reached far ON far.id = dst
    GROUP BY dst, far.dist, near.dist HAVING far.dist = min(near.dist) + 1),
routes AS (
    SELECT 1::BIGINT AS id, 0 AS dist, NULL::BIGINT AS parent, '1' AS route
    UNION ALL SELECT tree.*, route || ',' || tree.id FROM routes JOIN tree ON tree.parent = routes.id)
SELECT * FROM routes"""


def route_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's shortest-path count and single-source betweenness from account 1."""
    return brokers.route_brokers(inputs.read_stored_edges(spark, data_dir), source=1)


def multi_source_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop distance from each source account to every account reachable from it."""
    edges = inputs.read_stored_edges(spark, data_dir)
    sources = inputs.source_accounts(spark, data_dir)
    return multi_source.multi_source_shortest_paths(edges, sources).drop("direction")


MULTI_SOURCE_DISTANCES_SQL = f"""
WITH RECURSIVE {sql.STORED_EDGES}, {sql.distances("reached", _LISTED_STARTS)} SELECT * FROM reached"""


def hop_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of outbound and inbound hop distances for each source account."""
    return multi_source.hop_histogram(
        inputs.read_stored_edges(spark, data_dir),
        inputs.source_accounts(spark, data_dir),
    )


HOP_HISTOGRAM_SQL = f"""
WITH RECURSIVE {sql.STORED_EDGES}, turned AS (SELECT dst AS src, src AS dst FROM edges),
{sql.distances("outward", _LISTED_STARTS)}, {sql.distances("inward", _LISTED_STARTS, "turned")}
SELECT source, direction, dist, count(*) AS accounts,
       sum(count(*)) OVER (PARTITION BY source, direction ORDER BY dist)::BIGINT AS reached
FROM (SELECT *, 'out' AS direction FROM outward UNION ALL SELECT *, 'in' FROM inward)
GROUP BY source, direction, dist"""


def ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph within two hops of each source account."""
    return traversal.ego_networks(
        inputs.read_stored_edges(spark, data_dir),
        inputs.source_accounts(spark, data_dir),
    )


EGO_NETWORKS_SQL = f"""
WITH RECURSIVE {sql.SIMPLE_EDGES}, {sql.distances("reached", _LISTED_STARTS)},
near AS MATERIALIZED (FROM reached WHERE dist <= 2)
SELECT x.source, src, dst, x.dist AS src_dist, y.dist AS dst_dist
FROM near x JOIN edges ON x.id = src JOIN near y ON y.id = dst AND y.source = x.source"""


def diameter_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lower bound on the graph's diameter and a pair of accounts at that distance."""
    edges = inputs.read_stored_edges(spark, data_dir)
    sources = inputs.source_accounts(spark, data_dir)
    return multi_source.estimate_diameter(edges, sources)


def pair_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance in the stored graph between each follow event's endpoints, exact up to three hops."""
    index = DistanceIndex(spark, inputs.new_output_folder(spark))
    index.build(inputs.read_stored_edges(spark, data_dir))
    return index.distances(
        inputs.follow_events(spark, data_dir).where("kind = 'follow' AND src <> dst")
    )
