"""SparkSession builders for the CLI and local mode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Recording the Python call site of every expression slows down jobs that build many plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches repeat their plans; these two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    app_name: str = "followgraph", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session whose master and resources come from ``spark-submit`` or Spark's defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def local_session(
    cores: int = 8, memory: str = "8g", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for local mode, with the Spark UI disabled."""
    local_options = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "4m",
        "spark.sql.shuffle.partitions": str(cores),
        # An edge compresses to a few bytes, so even a small file or shuffle is worth splitting across cores.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session(options={**local_options, **(options or {})})
