"""Size thresholds for choosing execution plans. They are configured per session and never affect results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_KEY = "spark.followgraph.rowsPerKey"
BROADCAST_BYTES = "spark.followgraph.broadcastBytes"

MAX_PARTITION_ROWS = 4_000_000
MAX_PARTITIONS = 100_000
# Memory multiplier for aggregations: a row with a unique grouping key is held in several hash tables at once.
GROUPING_LOAD = 4


def max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum rows per key in a single task. Keys above this threshold are split across tasks."""
    return int(spark.conf.get(ROWS_PER_KEY, "200000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count that uses all cores and fits each partition in memory, avoiding tiny partitions."""
    min_partition_rows = max_rows_per_key(spark) / 4
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / min_partition_rows)
    )
    return min(
        MAX_PARTITIONS, max(1, parallelism, math.ceil(rows / MAX_PARTITION_ROWS))
    )


def estimate_grouping_partitions(spark: SparkSession, rows: int) -> int:
    """Like :func:`estimate_partitions`, for high-cardinality aggregations with nearly one group per row."""
    return estimate_partitions(spark, rows * GROUPING_LOAD)


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark SQL options, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scoped_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily use enough shuffle partitions to sort or join the given number of rows without spilling."""
    partition_options = {
        "spark.sql.shuffle.partitions": str(estimate_partitions(spark, rows))
    }
    return session_options(
        spark,
        {**partition_options, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
