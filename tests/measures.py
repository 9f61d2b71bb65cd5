"""Test helpers for collecting partition and shuffle metrics from the Spark session."""

import re
from contextlib import contextmanager, suppress
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql import functions as F

from tests.builders import get_physical_plan

# Disable AQE so Spark neither coalesces small partitions nor splits skewed ones.
FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def explicit_partition_counts(df):
    """Return the partition count of each shuffle in the physical plan that sets one explicitly."""
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


def _shuffled_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def shuffled(spark):
    """Measure shuffle bytes written within the block, storing them in the yielded object's ``bytes`` on exit."""
    metrics = SimpleNamespace()
    initial_bytes = _shuffled_bytes(spark)
    yield metrics
    metrics.bytes = _shuffled_bytes(spark) - initial_bytes


def _shuffle_file_sizes(spark):
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ):
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def watch_shuffle_files(spark):
    """Return a function that reports the current disk usage, in bytes, of shuffle files created since this call."""
    existing_files = _shuffle_file_sizes(spark)
    return lambda: sum(
        size
        for path, size in _shuffle_file_sizes(spark).items()
        if path not in existing_files
    )


def record_results(monkeypatch, target, name):
    """Patch a function and return a list that collects its return values."""
    original, results = getattr(target, name), []

    def wrapper(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(target, name, wrapper)
    return results
