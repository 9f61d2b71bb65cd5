"""Strict parsing of the comma-separated fields of a text line.

Spark's casts accept more than the file formats allow (``NaN``, ``1d``, control characters), so each field is
validated against a regex before casting. Fields that don't match or are out of range for their type become null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _matches_with_padding(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[ \t]*+{pattern}[ \t]*+\z")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return _matches_with_padding(line, "")


def field(line: Column, position: int) -> Column:
    """Extract the field at a 1-based position, or an empty string if the line has too few fields."""
    if position == 1:
        return F.substring_index(line, ",", 1)
    # Unlike split, substring_index operates on bytes and only scans the line up to the requested field.
    padded = F.concat(line, F.lit("," * (position - 1)))
    return F.substring_index(F.substring_index(padded, ",", position), ",", -1)


def as_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing an optional sign and surrounding spaces and tabs."""
    return F.when(_matches_with_padding(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, fraction and exponent. Negative zero is normalized to zero."""
    value = text.try_cast("double")
    return F.when(
        _matches_with_padding(text, NUMBER_PATTERN) & (F.abs(value) < math.inf),
        value + 0.0,
    )
