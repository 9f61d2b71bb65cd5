"""Aliased columns built from SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword: ``named_columns(total="sum(pr)")`` returns ``[sum(pr) AS total]``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
