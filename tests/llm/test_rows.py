"""Tests for row keys, sampling and joining lookup columns back to input rows."""

from pyspark.sql import functions as F

from followgraph.llm.rows import add_lookup_columns, document_key, sample_rows, row_key
from tests.llm.builders import document_table


def test_row_key_distinguishes_nulls_empty_values_and_column_positions(spark):
    df = document_table(
        spark,
        [(None, "a", None), (None, None, "a"), (None, "", "a"), (0, "a", None)] * 2,
    )
    assert df.select(row_key("doc_id", "source", "text")).distinct().count() == 4


def test_lookup_column_replaces_existing_column_case_insensitively(spark):
    df = document_table(spark, [(1, "abc"), (2, "de")]).select(
        "doc_id", "text", F.lit("old").alias("SIZE")
    )
    lookup_df = df.where("doc_id = 1").select(
        document_key().alias("key"), F.length("text").alias("size")
    )
    result_df = add_lookup_columns(
        df, document_key(), lookup_df, lambda matched: {"size": matched["size"]}
    )
    assert sorted(result_df.collect()) == [(1, "abc", 3), (2, "de", None)]


def test_sample_is_independent_of_prefiltering_and_partitioning(spark):
    prefiltered_sample = sample_rows(
        spark.range(5000), total=5000, wanted=20, seed=1
    ).collect()
    assert len(prefiltered_sample) == 20
    assert (
        sample_rows(
            spark.range(5000).repartition(7), total=0, wanted=20, seed=1
        ).collect()
        == prefiltered_sample
    )
