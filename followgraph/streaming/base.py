"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from followgraph.plans.scratch import scratch_scope
from followgraph.plans.settings import session_options
from followgraph.sources.versioned import Merge, VersionedTable


class StreamJob(ABC):
    """A streaming job that incrementally updates tables. Its checkpoint and tables are stored under ``folder``.

    Batch n writes version n of each table and never reads a later version. Writes are therefore idempotent: a batch
    replayed after a restart supersedes its earlier attempt, with no data loss or double counting.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(
        self, name: str, schema: str, merge: Merge | None = None
    ) -> VersionedTable:
        """Return the versioned table ``name`` in the job's directory."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, merge)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    def options(self) -> dict[str, str]:
        """Return Spark SQL config overrides for this job only."""
        return {}

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with session_options(self.spark, self.options()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch_df, batch_id)
