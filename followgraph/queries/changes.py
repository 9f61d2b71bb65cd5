"""Reports on how follow events change the stored graph and its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs.maintenance import (
    DistanceTable,
    EdgeTable,
    FollowerCountTable,
    daily_batches,
)
from followgraph.jobs.periods import FollowPeriodTable
from followgraph.operators import events, tiers
from followgraph.queries import inputs, sql

_PAIRS = f"""{sql.STORED_EDGES}, {sql.VALID_EVENTS},
last_events AS (
    FROM usable QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1),
pairs AS MATERIALIZED (
    SELECT src, dst, stored IS NOT NULL AS in_old, coalesce(kind = 'follow', true) AS in_new, event_time AS changed_at
    FROM (SELECT DISTINCT *, true AS stored FROM edges) FULL JOIN last_events USING (src, dst))"""


def follow_edges_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge follow events into the stored graph in batches of whole days and return the resulting edges."""
    table = EdgeTable(spark, inputs.new_output_folder(spark))
    table.create(inputs.read_stored_edges(spark, data_dir))
    for batch in daily_batches(inputs.follow_events(spark, data_dir), batches=4):
        table.merge(batch)
    return table.read()


FOLLOW_EDGES_MERGE_SQL = (
    f"WITH {_PAIRS} SELECT src, dst, changed_at FROM pairs WHERE in_new"
)


def follower_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert follower counts from follow events and return each account's total, gains and losses."""
    table = FollowerCountTable(spark, inputs.new_output_folder(spark))
    table.create(inputs.read_stored_edges(spark, data_dir))
    table.upsert(inputs.follow_events(spark, data_dir))
    return table.read()


FOLLOWER_COUNTS_UPSERT_SQL = f"""
WITH {_PAIRS}
SELECT dst AS id, count(*) FILTER (in_new) AS followers, count(*) FILTER (NOT in_old) AS gained,
       count(*) FILTER (NOT in_new) AS lost
FROM pairs WHERE in_old OR in_new GROUP BY dst"""


def distances_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts whose stored hop distance from account 1 changes after applying follow events."""
    edges = inputs.read_stored_edges(spark, data_dir)
    table = DistanceTable(spark, inputs.new_output_folder(spark))
    table.create(edges, source=1)
    return table.refresh(edges, inputs.follow_events(spark, data_dir))


DISTANCES_REFRESH_SQL = f"""
WITH RECURSIVE {_PAIRS}, new_edges AS (FROM pairs WHERE in_new),
{sql.single_source_distance_ctes("earlier", 1)}, {sql.single_source_distance_ctes("later", 1, "new_edges")}
SELECT id, earlier.dist AS old_dist, later.dist AS new_dist
FROM earlier FULL JOIN later USING (id) WHERE old_dist IS DISTINCT FROM new_dist"""


def follow_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply follow events in batches of whole days and return each edge's validity periods (SCD Type 2)."""
    table = FollowPeriodTable(spark, inputs.new_output_folder(spark))
    table.create(inputs.read_stored_edges(spark, data_dir))
    for batch in daily_batches(inputs.follow_events(spark, data_dir), batches=3):
        table.apply(batch)
    return table.read()


FOLLOW_PERIODS_JOB_SQL = f"""
WITH {sql.STORED_EDGES}, {sql.VALID_EVENTS},
changes AS (
    SELECT src, dst, kind = 'follow' AS present, event_time, event_id FROM usable
    UNION SELECT src, dst, true, NULL, NULL FROM edges),
flips AS (
    FROM changes
    QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id))
SELECT src, dst, ((row_number() OVER pair + 1) // 2)::INT AS period_no, event_time AS valid_from,
       lead(event_time) OVER pair AS valid_to
FROM flips WINDOW pair AS (PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id) QUALIFY present"""


def follower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's end-of-day follower count for every day its followers changed."""
    return events.follower_history(
        inputs.read_stored_edges(spark, data_dir), inputs.follow_events(spark, data_dir)
    )


FOLLOWER_HISTORY_SQL = f"""
WITH {sql.STORED_EDGES}, {sql.VALID_EVENTS}, stored AS (SELECT DISTINCT *, true AS in_old FROM edges),
daily AS (
    SELECT src, dst, make_timestamp(epoch_us(event_time))::DATE AS day,
           last(kind = 'follow' ORDER BY event_time, event_id) AS present
    FROM usable GROUP BY ALL),
flips AS (
    FROM daily LEFT JOIN stored USING (src, dst)
    QUALIFY present <> coalesce(lag(present) OVER (PARTITION BY src, dst ORDER BY day), in_old, false)),
days AS (
    SELECT dst AS id, day, count(*) FILTER (present) AS gained, count(*) FILTER (NOT present) AS lost
    FROM flips GROUP BY ALL)
SELECT *, (SELECT count(*) FROM stored WHERE dst = id)
          + sum(gained - lost) OVER (PARTITION BY id ORDER BY day)::BIGINT AS followers
FROM days"""


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by their follower-count tier before and after applying follow events."""
    return tiers.tier_transitions(
        inputs.read_stored_edges(spark, data_dir), inputs.follow_events(spark, data_dir)
    )


TIER_TRANSITIONS_SQL = f"""
WITH {_PAIRS},
counts AS (SELECT count(*) FILTER (in_old) AS before, count(*) FILTER (in_new) AS after FROM pairs GROUP BY dst),
points AS (SELECT before::DOUBLE AS value FROM counts WHERE before > 0),
{sql.kmeans_ctes(sql.literal_seeds_query(tiers.DEFAULT_SEEDS), 10)},
tiers AS (
    SELECT n, if(n = 0, -1, first(cid ORDER BY abs(n - centroid), cid)) AS tier
    FROM (SELECT before AS n FROM counts UNION SELECT after FROM counts), clusters_10 GROUP BY n)
SELECT x.tier AS old_tier, y.tier AS new_tier, count(*) AS accounts, sum(after - before)::BIGINT AS net_followers
FROM counts JOIN tiers x ON x.n = before JOIN tiers y ON y.n = after WHERE before + after > 0 GROUP BY ALL"""
