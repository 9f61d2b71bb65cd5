"""Formatting of rows as unquoted, comma-separated text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

# Opening and closing brackets for each record style.
BRACKETS = {"csv": ("", ""), "tuple": ("(", ")"), "row": ("[", "]")}


def _as_text(column: StructField) -> Column:
    if isinstance(column.dataType, ArrayType):
        return F.transform(
            column.name, lambda item: F.coalesce(item.cast("string"), F.lit(""))
        )
    return F.coalesce(F.col(column.name).cast("string"), F.lit(""))


def _brackets(style: str) -> tuple[str, str]:
    if style not in BRACKETS:
        raise ValueError(f"style must be one of {list(BRACKETS)}, not {style!r}")
    return BRACKETS[style]


def record_line(schema: StructType, style: str) -> Column:
    """Join all columns with commas inside the style's brackets. Arrays are flattened and nulls become empty fields."""
    opening, closing = _brackets(style)
    fields = F.concat_ws(",", *map(_as_text, schema.fields))
    return F.concat(F.lit(opening), fields, F.lit(closing)) if opening else fields


def strip_record_brackets(line: Column, style: str) -> Column:
    """Strip the enclosing brackets from a line produced by :func:`record_line`."""
    opening, closing = _brackets(style)
    return F.btrim(line, F.lit(opening + closing)) if opening else line
