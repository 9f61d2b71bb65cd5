"""Common table expressions (CTEs) shared by the reports' DuckDB queries."""

from __future__ import annotations

from collections.abc import Iterable

from followgraph.sources.text import MAX_DIST


def trim_field(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and tabs from a field."""
    return f"trim({expr}, ' ' || chr(9))"


def parse_bigint(expr: str) -> str:
    """Return SQL that parses a field as a 64-bit integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({trim_field(expr)}, '[+-]?[0-9]+') THEN try_cast({trim_field(expr)} AS BIGINT) END"


def number(expr: str) -> str:
    """Return SQL that parses a field as a finite double, or null if it is invalid."""
    value = f"try_cast({trim_field(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trim_field(expr)}, '[-+.0-9eE]+') AND isfinite({value}) THEN {value} END"


FIELD_1 = "split_part(line, ',', 1)"
FIELD_2 = "split_part(line, ',', 2)"

STORED_EDGES = "edges AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"
SIMPLE_EDGES = "edges AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst)"
CRAWL = f"""crawl AS MATERIALIZED (
    SELECT * FROM (SELECT {parse_bigint(FIELD_1)} AS src, {parse_bigint(FIELD_2)} AS dst FROM edge_lines)
    WHERE src IS NOT NULL AND dst IS NOT NULL)"""
CRAWLED_EDGES = f"{CRAWL}, edges AS (SELECT * FROM crawl)"
REPORTED_POINTS = f"""points AS MATERIALIZED (
    SELECT * FROM (SELECT {parse_bigint(FIELD_1)} AS id, {number(FIELD_2)} AS value FROM count_lines)
    WHERE id IS NOT NULL AND value IS NOT NULL)"""

# These CTEs depend on an `edges` CTE.
ACCOUNTS = "accounts AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"
FOLLOWER_COUNTS = (
    "counts AS (SELECT dst AS id, count(*) AS followers FROM edges GROUP BY dst)"
)
FOLLOWER_POINTS = "points AS MATERIALIZED (SELECT dst AS id, count(*)::DOUBLE AS value FROM edges GROUP BY dst)"
PATHS = "paths AS (SELECT x.src, x.dst AS mid, y.dst FROM edges x JOIN edges y ON x.dst = y.src)"
TRIANGLES = """triangles AS (
    SELECT DISTINCT x.src AS a, y.src AS b, z.src AS c
    FROM edges x JOIN edges y ON x.dst = y.src JOIN edges z ON y.dst = z.src AND z.dst = x.src
    WHERE x.src < y.src AND x.src < z.src AND y.src <> z.src)"""

VALID_EVENTS = """usable AS (
    SELECT DISTINCT * FROM follow_events
    WHERE src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL AND kind IN ('follow', 'unfollow'))"""
FOLLOWS = f"{VALID_EVENTS}, follows AS (SELECT * FROM usable WHERE kind = 'follow' AND src <> dst)"


def distances(cte_name: str, anchor_query: str, edge_table: str = "edges") -> str:
    """Build a recursive shortest-distance CTE ``(source, id, dist)`` over ``edge_table`` from ``anchor_query``."""
    return f"""{cte_name} (source, id, dist) USING KEY (source, id) AS (
    {anchor_query}
    UNION ALL (
        SELECT latest.source, e.dst, least(min(latest.dist), {MAX_DIST - 1}) + 1
        FROM {cte_name} latest
        JOIN {edge_table} e ON e.src = latest.id
        LEFT JOIN recurring.{cte_name} known ON known.source = latest.source AND known.id = e.dst
        WHERE known.dist IS NULL OR known.dist - 1 > latest.dist
        GROUP BY latest.source, e.dst))"""


def single_source_distance_ctes(
    cte_name: str, source_id: int, edge_table: str = "edges"
) -> str:
    """Build the :func:`distances` CTE for a single source account."""
    return distances(
        cte_name, f"SELECT {source_id}::BIGINT, {source_id}::BIGINT, 0", edge_table
    )


def pagerank_ctes(
    iterations: int,
    initial_rank: str = "1 / count(*) OVER ()",
    damping: float = 1,
    personalized: bool = False,
) -> str:
    """Build PageRank CTEs ``ranks_0`` to ``ranks_<iterations>`` over ``accounts`` and ``edges``.

    ``initial_rank`` is the SQL expression for each account's starting rank.
    """
    ctes = [
        f"""ranks_0 AS MATERIALIZED (
    SELECT id, degree, ({initial_rank})::DOUBLE AS start_pr, start_pr AS pr
    FROM accounts LEFT JOIN (SELECT src AS id, count(*) AS degree FROM edges GROUP BY src) USING (id))"""
    ]
    for i in range(iterations):
        teleport_mass = (
            f"(SELECT sum(pr * if(degree IS NULL, 1, 1 - {damping})) FROM ranks_{i})"
        )
        ctes.append(f"""ranks_{i + 1} AS MATERIALIZED (
    SELECT id, degree, start_pr, r.pr AS previous,
           {damping} * coalesce(received, 0) + {teleport_mass} * {"start_pr" if personalized else "1 / count(*) OVER ()"} AS pr
    FROM ranks_{i} r LEFT JOIN (
        SELECT dst AS id, sum(pr / degree) AS received FROM edges JOIN ranks_{i} ON id = src GROUP BY dst
    ) USING (id))""")
    return ",\n".join(ctes)


def literal_seeds_query(centroids: Iterable[float]) -> str:
    """Build a ``(folder, centroid)`` query for one set of literal seed centroids."""
    return f"SELECT '' AS folder, unnest({list(centroids)})::DOUBLE AS centroid"


def stored_seeds_query(folder: str | None = None) -> str:
    """Build a ``(folder, centroid)`` query for the seed centroids stored in one folder, or in all by default."""
    condition = f"folder = '{folder}'" if folder else "true"
    return f"SELECT DISTINCT folder, {number(FIELD_1)} AS centroid FROM centroid_lines WHERE {condition}"


def kmeans_ctes(seeds_query: str, iterations: int) -> str:
    """Build ``nearest_<i>`` and ``clusters_<i>`` CTEs for each k-means iteration over ``points``, per seed folder.

    Values are first clamped to the centroid range, because far outside it all distances round to the same double.
    """
    ctes = [f"""clusters_0 AS MATERIALIZED (
    SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY centroid) - 1)::INT AS cid, centroid
    FROM ({seeds_query}) WHERE centroid IS NOT NULL)"""]
    for i in range(1, iterations + 1):
        ctes.append(f"""nearest_{i} AS MATERIALIZED (
    SELECT folder, value, first(cid ORDER BY abs(least(greatest(value, lowest), highest) - centroid), cid) AS cid
    FROM (SELECT DISTINCT value FROM points), clusters_{i - 1} JOIN (
        SELECT folder, min(centroid) AS lowest, max(centroid) AS highest FROM clusters_{i - 1} GROUP BY folder
    ) USING (folder)
    GROUP BY folder, value),
clusters_{i} AS MATERIALIZED (
    SELECT folder, {i} AS iteration, cid, coalesce(avg(value), c.centroid) AS centroid, c.centroid AS previous,
           count(value) AS size, coalesce(var_pop(value) * count(value), 0) AS sse,
           min(value) AS low, max(value) AS high
    FROM clusters_{i - 1} c LEFT JOIN (nearest_{i} JOIN points USING (value)) USING (folder, cid)
    GROUP BY folder, cid, c.centroid)""")
    return ",\n".join(ctes)


def cluster_history_ctes(seeds_query: str, iterations: int = 10) -> str:
    """Build the ``history`` CTE: clusters per iteration up to ``last``, where the truncated SSE stops changing."""
    union_query = " UNION ALL ".join(
        f"FROM clusters_{i}" for i in range(1, iterations + 1)
    )
    return f"""{kmeans_ctes(seeds_query, iterations)},
every_iteration AS ({union_query}),
repeats AS (
    SELECT folder, iteration,
           sum(floor(sse * 1000)) = lag(sum(floor(sse * 1000)), 1, 0) OVER run
           OR list(size ORDER BY cid) = lag(list(size ORDER BY cid)) OVER run AS repeated
    FROM every_iteration GROUP BY folder, iteration WINDOW run AS (PARTITION BY folder ORDER BY iteration)),
history AS (
    SELECT * FROM every_iteration JOIN (
        SELECT folder, coalesce(min(iteration) FILTER (repeated), {iterations}) AS last FROM repeats GROUP BY folder
    ) USING (folder) WHERE iteration <= last)"""
