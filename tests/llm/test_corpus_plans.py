"""Tests for the corpus operators' physical plans and their recovery from executor loss."""

import re
from functools import partial

import pytest

from followgraph.llm.curriculum import (
    assign_round_robin,
    schedule_documents,
    training_order,
)
from followgraph.llm.pii import find_personal_data
from followgraph.llm.quality_rules import judge_quality
from followgraph.llm.repeats import remove_duplicate_substrings
from followgraph.llm.rows import add_lookup_columns, document_key
from followgraph.plans import snapshot
from tests.builders import collect_dict, get_physical_plan
from tests.failures import count_calls
from tests.llm.builders import document_table, prose
from tests.measures import shuffled


@pytest.fixture
def documents(spark):
    return snapshot.store(
        document_table(spark, [(id_, prose(id_ % 40, 2000)) for id_ in range(60)])
    ).frame


def mix(documents):
    return training_order(schedule_documents(documents, assign_round_robin((1, 2))))


@pytest.mark.parametrize("operator", [mix, judge_quality])
def test_mixing_and_quality_rules_use_no_python_udfs(documents, monkeypatch, operator):
    snapshot_calls = count_calls(monkeypatch, snapshot, "measured")
    plans = [
        get_physical_plan(operator(documents)),
        *(get_physical_plan(df) for (df,) in snapshot_calls),
    ]
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop|SinglePartition",
        "".join(plans),
    )


def test_pii_detection_does_not_shuffle(documents):
    assert "Exchange" not in get_physical_plan(find_personal_data(documents))


def test_unused_text_column_is_not_shuffled(spark, documents):
    lookup_df = snapshot.store(
        documents.select(document_key().alias("key"), "n_chars")
    ).frame
    joined_df = add_lookup_columns(
        documents, document_key(), lookup_df, lambda match: {"size": match["n_chars"]}
    )
    with shuffled(spark) as shuffle_metrics:
        sizes = collect_dict(joined_df.select("doc_id", "size"))
    assert shuffle_metrics.bytes < sum(sizes.values()) / 50


def test_recovers_from_shuffle_file_loss_between_steps(spark, documents, monkeypatch):
    def run_after_shuffle_loss(original, df, **metrics):
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original(df, **metrics)

    monkeypatch.setattr(
        snapshot, "measured", partial(run_after_shuffle_loss, snapshot.measured)
    )
    deduplicated_texts = collect_dict(
        remove_duplicate_substrings(documents).select("doc_id", "kept_text")
    )
    assert deduplicated_texts == {
        id_: prose(id_, 2000) if id_ < 40 else "" for id_ in range(60)
    }
    assert not spark.sparkContext._jsc.getPersistentRDDs()
