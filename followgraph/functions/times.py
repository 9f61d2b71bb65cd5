"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def _floor_micros(timestamp_col: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {unit_micros}))"


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros(timestamp_col, DAY_MICROS)} div {DAY_MICROS}))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return F.expr(f"timestamp_micros({_floor_micros(timestamp_col, HOUR_MICROS)})")


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed microseconds between two timestamp columns."""
    return F.unix_micros(end_col) - F.unix_micros(start_col)
