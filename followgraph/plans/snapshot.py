"""Intermediate results materialized to shared storage, with metrics collected during the write."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from followgraph.functions.named import named_columns
from followgraph.plans import scratch, settings

# Shuffle files are not needed once a table is written, but Spark would keep them until its next garbage collection.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and its size metrics.

    After :meth:`select`, :meth:`where` or :meth:`derive`, ``rows`` and ``bytes`` are upper bounds.
    """

    frame: DataFrame
    metrics: Mapping[str, Any]
    folder: str | None = None

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    @property
    def bytes(self) -> int:
        return self.metrics["bytes"] or 0

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= settings.max_broadcast_bytes(self.frame.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.fits_broadcast else self.frame

    def derive(self, frame: DataFrame) -> Snapshot:
        """Return a snapshot that reuses these metrics for ``frame``, which must be no larger than the original."""
        return replace(self, frame=frame)

    def select(self, *expressions: str) -> Snapshot:
        """Project the rows using SQL expressions, which must not increase the row size."""
        return self.derive(self.frame.selectExpr(*expressions))

    def where(self, condition: str) -> Snapshot:
        """Filter the rows by a SQL condition."""
        return self.derive(self.frame.where(condition))

    def discard(self) -> None:
        """Delete the scratch files. DataFrames that read this snapshot must not be evaluated afterwards."""
        if self.folder:
            scratch.discard(self.frame.sparkSession, self.folder)


def _value_bytes(column: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"16 + coalesce(octet_length({column}), 0)"
    if isinstance(kind, ArrayType):
        element_bytes = _value_bytes("item", kind.elementType)
        return f"24 + coalesce(aggregate({column}, 0L, (total, item) -> total + {element_bytes}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes(f"{column}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    return "8"


def measured(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Observe the given SQL aggregates on a DataFrame, along with the default ``rows`` and ``bytes`` metrics.

    Returns the observed DataFrame and a function that retrieves the metrics after it is written, with no extra scan.
    """
    row_bytes = " + ".join(
        [
            "8L",
            *(_value_bytes(f"`{field.name}`", field.dataType) for field in rows.schema),
        ]
    )
    metrics = {"rows": "count(1)", "bytes": f"sum({row_bytes})", **metrics}
    observation = Observation()
    observed = rows.observe(observation, *named_columns(**metrics))
    return observed, lambda: observation.get


def store(rows: DataFrame, **metrics: str) -> Snapshot:
    """Materialize rows as a scratch Parquet table, which is compact and gives later plans accurate size statistics."""
    spark = rows.sparkSession
    folder = scratch.scratch_folder(spark, "table")
    observed, get_metrics = measured(rows, **metrics)
    with settings.session_options(spark, FREE_SHUFFLES):
        observed.write.parquet(folder)
    return Snapshot(
        spark.read.schema(rows.schema).parquet(folder), get_metrics(), folder
    )


def replace_snapshot(
    previous: Snapshot | None, rows: DataFrame, **metrics: str
) -> Snapshot:
    """Materialize rows with :func:`store`, then discard the previous snapshot, if any."""
    snapshot = store(rows, **metrics)
    if previous:
        previous.discard()
    return snapshot


def release_caches(caches: list[DataFrame], *consumed_dfs: DataFrame) -> None:
    """Unpersist and clear ``caches``, then delete the shuffle files of ``consumed_dfs`` back to any cached ancestors.

    Spark would otherwise keep the files until its next garbage collection. They are recomputed if needed again.
    """
    rdds = [df.rdd for df in consumed_dfs]
    while caches:
        caches.pop().unpersist()
    for rdd in rdds:
        rdd.cleanShuffleDependencies(blocking=True)


def checkpoint(
    rows: DataFrame, upstream_caches: list[DataFrame] | None = None, **metrics: str
) -> Snapshot:
    """Checkpoint rows, preserving their partitioning.

    If ``upstream_caches`` is given, release those caches and the intermediate shuffle files afterwards.
    """
    observed, get_metrics = measured(rows, **metrics)
    checkpointed, folder = scratch.reliable_checkpoint(observed)
    if upstream_caches is not None:
        release_caches(upstream_caches, observed)
    return Snapshot(checkpointed, get_metrics(), folder)
