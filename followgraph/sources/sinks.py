"""Writers for text directories and Parquet tables.

Writing to an existing path fails unless ``replace=True``. Replacing deletes nothing: the new output is written
to a sibling staging directory and renamed into place once complete, and the old output is backed up as
``_<name>.replaced-<suffix>``. A failed run or a mistyped path therefore loses no data.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from followgraph.functions.records import record_line
from followgraph.sources import files


def _write_staged(
    spark: SparkSession, write_fn: Callable[[str], None], path: str, replace: bool
) -> None:
    if not (replace and files.exists(spark, path)):
        files.require_absent(spark, path)
        write_fn(path)
        return
    parent, name = posixpath.split(path.rstrip("/"))
    suffix = uuid.uuid4().hex[:12]
    staging_path = posixpath.join(parent, f"_{name}.staged-{suffix}")
    write_fn(staging_path)
    files.rename(spark, path, posixpath.join(parent, f"_{name}.replaced-{suffix}"))
    files.rename(spark, staging_path, path)


def write_lines(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a DataFrame with a single string column as text, unchanged."""
    _write_staged(df.sparkSession, df.write.text, path, replace)


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write unquoted ``a,b,...`` lines without a header. Arrays are flattened, and nulls are empty fields."""
    write_records(df, path, "csv", replace)


def write_records(
    df: DataFrame, path: str, style: str = "tuple", replace: bool = False
) -> None:
    """Write ``(a,b)`` lines, or ``[a,b]`` lines with ``style="row"``."""
    write_lines(df.select(record_line(df.schema, style)), path, replace)


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _write_staged(df.sparkSession, df.write.parquet, path, replace)
    return df.sparkSession.read.schema(df.schema).parquet(path)
