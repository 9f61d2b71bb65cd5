"""Column expressions for text processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(column_name, F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # Skip single spaces, which are by far the most common case and need no replacement.
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an outer expression referenced in a lambda for every array element, which takes quadratic time
    on long texts. Binding it as a lambda argument turns each reference into a lookup.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sorted_contains(ascending: Column, value: Column) -> Column:
    """Check whether a sorted array contains a value, using binary search. Return false if either is null."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(ascending, next_index) <= value, next_index).otherwise(
            index
        )

    exponents = F.sequence(F.log2(F.array_size(ascending) + 1).cast("int"), F.lit(0))
    return F.coalesce(
        F.get(ascending, F.aggregate(exponents, F.lit(0), advance)) == value,
        F.lit(False),
    )
