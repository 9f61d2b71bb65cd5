"""Schemas and readers for the Parquet tables in a data directory, and a helper for small local DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_SCHEMA = "src bigint, dst bigint"
RANK_SCHEMA = "id bigint, pr double"
EVENT_SCHEMA = "event_id bigint, src bigint, dst bigint, kind string, event_time timestamp, logged_at timestamp"
LINE_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "follow_edges": EDGE_SCHEMA,
    "follow_events": EVENT_SCHEMA,
    "start_ranks": RANK_SCHEMA,
    "source_accounts": "id bigint",
    "edge_lines": LINE_SCHEMA,
    "count_lines": LINE_SCHEMA,
    "state_lines": LINE_SCHEMA,
    "centroid_lines": f"folder string, {LINE_SCHEMA}",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in a data directory; it may be a single file or a directory of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_edge_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of edges as ``(src, dst)``."""
    return spark.read.schema(EDGE_SCHEMA).parquet(path)


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of follow events."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_rank_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of ranks as ``(id, pr)``."""
    return spark.read.schema(RANK_SCHEMA).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as parameters or centroids.

    Converting through Arrow embeds the rows in the plan as a local relation, so reading them needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
