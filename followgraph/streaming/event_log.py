"""Event history stored in a table instead of the streaming state store.

Events and their duplicates can arrive arbitrarily late, so a watermark could never evict state and it would grow
without bound. A table partitioned by day avoids this, because each batch reads only the partitions it affects.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.functions.times import utc_day
from followgraph.sources.tables import EVENT_SCHEMA
from followgraph.sources.versioned import VersionedTable

MAX_DAY_RANGES = 32

# Inclusive (start, end) ranges, in days since 1970-01-01.
DayRanges = list[tuple[int, int]]


class IngestedBatch(NamedTuple):
    """A batch's previously unseen events, and date ranges covering every day in the batch."""

    events: DataFrame
    days: DayRanges


def day_ranges(rows: DataFrame, day: Column) -> DayRanges:
    """Return at most ``MAX_DAY_RANGES`` ranges that cover the days in ``rows``, split at the largest gaps.

    Producer clock skew can spread a batch over arbitrarily many dates, so days are not collected individually.
    """
    day_window = Window.orderBy("day")
    days = rows.select(F.unix_date(day).alias("day")).distinct()
    # The earliest day wraps around to the latest and is ranked as the largest gap.
    prev_day = F.coalesce(
        F.lag("day").over(day_window), F.max("day").over(Window.partitionBy())
    )
    gaps = days.select("day", prev_day.alias("previous")).orderBy(
        F.expr("previous < day"), F.expr("previous - day")
    )
    top_gaps = gaps.limit(MAX_DAY_RANGES).collect()
    return list(
        zip(
            sorted(gap.day for gap in top_gaps),
            sorted(gap.previous for gap in top_gaps),
            strict=True,
        )
    )


class EventLog:
    """A deduplicated event table partitioned by ``day``, the UTC date of the ``time`` column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time: str = "event_time",
        day: str = "event_day",
    ) -> None:
        self._time = time
        self._day = day
        self._table = VersionedTable(
            spark, folder, f"{EVENT_SCHEMA}, {day} date", partition_by=day
        )

    def read(self) -> DataFrame:
        """Read all ingested events, including the day partition column."""
        return self._table.read()

    def read_days(self, days: DayRanges, batch_id: int, margin: int = 0) -> DataFrame:
        """Read events as of ``batch_id`` in the given date ranges, extended by ``margin`` days on each side."""
        predicates = (
            f"unix_date({self._day}) BETWEEN {start - margin} AND {end + margin}"
            for start, end in days
        )
        return self._table.read(batch_id).where(" OR ".join(predicates) or "false")

    def land(self, events: DataFrame, batch_id: int) -> IngestedBatch:
        """Append previously unseen events. Duplicates are identical rows, so only the batch's days are checked."""
        dated_df = events.withColumn(self._day, utc_day(self._time))
        days = day_ranges(dated_df, F.col(self._day))
        seen_ids = self.read_days(days, batch_id - 1).select("event_id")
        return IngestedBatch(
            self._table.append(
                batch_id, dated_df.distinct().join(seen_ids, "event_id", "left_anti")
            ),
            days,
        )
