"""Versioned Parquet tables with atomic commits.

Each write creates a new subdirectory (a segment, or layer) and commits it with a marker file. Nothing is overwritten
or deleted, so an interrupted write leaves the table unchanged. If a write is retried, only the last committed attempt
is visible. Concurrent writers are not supported. Versions are consecutive, starting at 0 or 1. Each has its own
directory of segments, so looking up a version never requires listing the others.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from followgraph.sources import files
from followgraph.sources.tables import create_local_df

Merge = Callable[[DataFrame], DataFrame]

COMPLETE_MARKER = "_COMPLETE"
FOLD_WIDTH = 8
_LAYER_NAME = re.compile(r"from(\d+)-(\d+)")


def _version_name(version: int) -> str:
    return f"v{version:08d}"


class _Segment(NamedTuple):
    """A segment covering versions ``first`` to ``last``. ``serial`` is its write sequence number within ``last``."""

    first: int
    last: int
    serial: int

    @property
    def name(self) -> str:
        return f"{_version_name(self.last)}/from{self.first}-{self.serial}"


def latest_by(*keys: str) -> Merge:
    """Return a merge function that upserts by key, keeping the row from the latest version."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in rows.columns if name not in (*keys, "version")
        ]
        return rows.groupBy(*keys).agg(
            *(F.max_by(name, "version").alias(name) for name in value_columns)
        )

    return merge


class VersionedTable:
    """A table in which each version either replaces all rows or appends new ones.

    The cost of an append depends only on the appended rows. ``merge`` combines multiple segments on read and receives
    an extra ``version`` column. Without it, segments are unioned. Every 8th version compacts the last 8 versions into
    one segment, every 64th the last 64, and so on, which limits the number of directories a read opens. Version 0,
    which usually holds most of the data, is never rewritten.

    Segments are partitioned by the ``partition_by`` column or by ``bucket``, an integer expression.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Merge | None = None,
        partition_by: str | None = None,
        bucket: Column | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._schema = schema if bucket is None else f"{schema}, bucket int"
        self._columns = StructType.fromDDL(schema).names
        self._merge = merge
        self._derived = {} if bucket is None else {"bucket": bucket}
        self._partition_by = partition_by if bucket is None else "bucket"

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        upper = 1
        while self._layer(upper):
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2,
                key=lambda version: not self._layer(version),
            )
            - 1
        )

    def require_new(self) -> None:
        """Raise ``FileExistsError`` if the table already exists."""
        if self.latest_version() >= 0:
            raise FileExistsError(f"there already is a table in {self.folder}")

    def next_version(self) -> int:
        """Return the next version number. The table must already exist."""
        if (latest := self.latest_version()) < 0:
            raise FileNotFoundError(
                f"there is no table in {self.folder}; create it first"
            )
        return latest + 1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._combine(self._layers(version))

    def read_unmerged(self, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but skip the merge and keep ``version`` and any ``bucket`` so callers can filter first."""
        return self._unite(self._layers(version))

    def replace(self, version: int, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` as of ``version``, and return them read back from storage."""
        return self._write(0, version, rows)

    def append(self, version: int, rows: DataFrame) -> DataFrame:
        """Append ``rows``, which must already be merged, as ``version``, and return them read back from storage."""
        appended_df = self._write(version, version, rows)
        compaction_span = 1
        while version and version % (compaction_span * FOLD_WIDTH) == 0:
            compaction_span *= FOLD_WIDTH
        if compaction_span > 1:
            recent_segments = [
                segment
                for segment in self._layers(version)
                if segment.last > version - compaction_span
            ]
            self._write(
                recent_segments[-1].first, version, self._combine(recent_segments)
            )
        return appended_df

    def unused_folders(self) -> list[str]:
        """List segment paths unused by version 0 and the last two versions. Safe to delete while no job is writing."""
        latest = self.latest_version()
        live_segments = {*self._layers(latest), *self._layers(latest - 1)}
        segments = (
            segment
            for version in range(1, latest + 2)
            for segment in self._attempts(version)
        )
        return [
            f"{self.folder}/{segment.name}"
            for segment in segments
            if segment not in live_segments
        ]

    def _attempts(self, version: int) -> list[_Segment]:
        """List a version's segments, including uncommitted ones, newest first."""
        entries = files.entries(self.spark, f"{self.folder}/{_version_name(version)}")
        matches = filter(None, (_LAYER_NAME.fullmatch(entry.name) for entry in entries))
        return sorted(
            (_Segment(int(m[1]), version, int(m[2])) for m in matches),
            key=lambda segment: -segment.serial,
        )

    def _marker(self, segment: _Segment) -> str:
        return f"{self.folder}/{segment.name}/{COMPLETE_MARKER}"

    def _layer(self, version: int) -> _Segment | None:
        return next(
            (
                seg
                for seg in self._attempts(version)
                if files.exists(self.spark, self._marker(seg))
            ),
            None,
        )

    def _layers(self, version: int | None = None) -> list[_Segment]:
        """List the committed segments that make up a version, newest first. Empty if the version predates the table."""
        segments = []
        version = self.latest_version() if version is None else version
        while version >= 0 and (segment := self._layer(version)):
            segments.append(segment)
            version = segment.first - 1
        if version > 0:
            raise FileNotFoundError(f"{self.folder} has no version {version}")
        return segments

    def _scan(self, segment: _Segment) -> DataFrame:
        df = self.spark.read.schema(self._schema).parquet(
            f"{self.folder}/{segment.name}"
        )
        return df.selectExpr("*", f"{segment.last}L AS version")

    def _unite(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return create_local_df(self.spark, [], f"{self._schema}, version bigint")
        return reduce(DataFrame.union, map(self._scan, segments))

    def _combine(self, segments: list[_Segment]) -> DataFrame:
        df = self._unite(segments)
        return (
            self._merge(df) if self._merge and len(segments) > 1 else df
        ).selectExpr(*self._columns)

    def _write(self, first: int, last: int, rows: DataFrame) -> DataFrame:
        if last > 1 and not self._layer(last - 1):
            raise ValueError(f"version {last} of {self.folder} would leave a gap")
        segment = _Segment(
            first,
            last,
            1 + max((attempt.serial for attempt in self._attempts(last)), default=0),
        )
        rows = rows.selectExpr(*self._columns).withColumns(self._derived)
        output_df = (
            rows.hint("rebalance", self._partition_by) if self._partition_by else rows
        )
        output_df.write.parquet(
            f"{self.folder}/{segment.name}", partitionBy=self._partition_by
        )
        files.create_marker(self.spark, self._marker(segment))
        return self._scan(segment).selectExpr(*self._columns)
