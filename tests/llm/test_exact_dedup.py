"""Tests for Golomb coding and exact deduplication via fingerprint exchange."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from followgraph.llm import exact_dedup, golomb
from followgraph.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from followgraph.plans import snapshot
from tests.builders import collect_dict, collect_rows
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    document_table,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.measures import largest_partition_fraction, shuffled

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def expected_groups(rows):
    groups = defaultdict(list)
    for id_, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(id_)
    return Counter(
        (id_, ids[0], len(ids), i == 0)
        for ids in groups.values()
        for i, id_ in enumerate(ids)
    )


def random_rows(count):
    rng = random.Random(count)
    return [
        (id_, "".join(rng.choices("abé \n\x0b\xa0", k=rng.randrange(7))))
        for id_ in range(count)
    ]


def hashed_texts(spark, seed_expr):
    """Return 2000 incompressible 2 KB documents in 8 partitions."""
    text_expr = f"array_join(transform(sequence(1, 32), word -> sha2(concat({seed_expr}, ' ', word), 256)), ' ')"
    return spark.range(0, 2000, numPartitions=8).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


@pytest.mark.parametrize(
    ("count", "span"),
    [(0, 9), (1, 1), (50, 3), (1, 2**62), (300, 2**40), (5000, 5000 * 1500)],
)
def test_golomb_encoding_round_trips_and_is_compact(count, span):
    values = np.sort(np.random.default_rng(count).integers(span, size=count))
    encoded = golomb.encode(values, span)
    assert golomb.decode(encoded, count, span).tolist() == values.tolist()
    assert count < 100 or 8 * len(encoded) / count < math.log2(span / count) + 1.7


@pytest.mark.parametrize(
    "false_alarm_bits", [0, 10], ids=["most_fingerprints_collide", "default"]
)
def test_duplicate_groups_match_reference_implementation(
    spark, monkeypatch, false_alarm_bits
):
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", 100)
    monkeypatch.setattr(exact_dedup, "SENT_BYTES", 50)
    rows = random_rows(1500)
    groups_df = exact_duplicate_groups(
        document_table(spark, rows).repartition(5), false_alarm_bits=false_alarm_bits
    )
    assert collect_rows(groups_df.select(RESULT_COLUMNS)) == expected_groups(rows)


def test_unique_texts_are_not_shuffled(spark):
    with shuffled(spark) as shuffle_metrics:
        actual = collect_dict(
            exact_duplicate_groups(hashed_texts(spark, "id % 1999")).select(
                "doc_id", "keep_id"
            )
        )
    assert actual == {id_: id_ % 1999 for id_ in range(2000)}
    assert shuffle_metrics.bytes < 2000 * 2048 / 100


def test_large_group_is_shuffled_once_per_partition_without_skew(
    spark, fixed_partitions
):
    with shuffled(spark) as shuffle_metrics:
        groups_df = exact_duplicate_groups(hashed_texts(spark, "if(id % 2 = 0, 0, id)"))
        assert groups_df.where("group_size = 1000 AND keep_id = 0").count() == 1000
    assert shuffle_metrics.bytes < 1000 * 2048 / 20
    assert largest_partition_fraction(groups_df.where("keep_id = 0")) < 0.5


def test_recovers_from_shuffle_file_loss_between_steps(spark, monkeypatch):
    def measure_after_shuffle_loss(original_measured, df, **metrics):
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_measured(df, **metrics)

    monkeypatch.setattr(
        snapshot, "measured", partial(measure_after_shuffle_loss, snapshot.measured)
    )
    groups_df = exact_duplicate_groups(
        document_table(spark, random_rows(200)).repartition(3)
    )
    assert collect_rows(groups_df.select(RESULT_COLUMNS)) == expected_groups(
        random_rows(200)
    )


def test_deduplicates_on_custom_content_and_preserves_invalid_utf8(spark):
    documents = document_table(spark, enumerate(["ff", "fe", "ff"])).withColumn(
        "text", F.unhex("text").cast("string")
    )
    deduped_df = drop_exact_duplicates(documents, content=F.col("text"))
    assert collect_dict(deduped_df.select("doc_id", F.hex("text"))) == {
        0: "FF",
        1: "FE",
    }


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (7, " "),
        (8, prose("nameless")),
        (9, prose("long", 40_000).replace(" ", "\t ")),
    ]
    documents = with_conflicting_columns(
        document_table(spark, rows).repartition(20)
    ).withColumn("KEPT", F.lit("old"))
    group_rows = exact_duplicate_groups(documents).collect()
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in group_rows
    ) == expected_groups(rows)
    deduped_df = drop_exact_duplicates(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert collect_rows(deduped_df.select("doc_id", "text")) == Counter(
        rows[i] for i in (1, 2, 3, 4, 6, 7, 11)
    )
    assert_conflicting_columns_preserved(group_rows + deduped_df.collect())


def test_empty_table_returns_empty_result(spark):
    assert drop_exact_duplicates(document_table(spark, [])).collect() == []
