"""Schemas and reader for the text tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "findings": "path string, before string, candidate string, after string, label int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
