"""Tests for the NBSVM quality classifier. Low-quality examples are synthetic, deliberately corrupted text."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from followgraph.llm import nbsvm
from followgraph.sources.tables import create_local_df
from tests.builders import collect_dict
from tests.failures import count_calls
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    document_table,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def sample_text(id_):
    words = prose(id_, 30 + id_ % 50).split()
    corrupted_texts = {
        0: " | ".join(words),
        4: "!! ".join(words).upper(),
        8: f"unseen{id_} " * len(words),
    }
    return corrupted_texts.get(id_ % 12, " ".join(words))


def label_table(spark, labels):
    return create_local_df(spark, labels, "doc_id bigint, label int")


@pytest.fixture
def documents(spark):
    return document_table(spark, [(id_, sample_text(id_)) for id_ in range(500)])


@pytest.fixture
def labels(spark):
    return label_table(spark, [(id_, int(id_ % 4 > 0)) for id_ in range(300)])


def plain_features(text):
    def get_char_class(byte):
        for pattern, replacement in (
            (b"[a-z]", b"a"),
            (b"[A-Z]", b"A"),
            (b"[0-9]", b"0"),
            (b"[\x80-\xff]", b"\x80"),
        ):
            byte = re.sub(pattern, replacement, byte)
        return byte

    words = text.encode().split()
    shapes = [
        (
            get_char_class(word[:1]),
            get_char_class(word[-1:]),
            min(len(word) // 4, 4),
            word == prev_word,
        )
        for word, prev_word in zip(words, [None, *words], strict=False)
    ]
    ngram_specs = [(words, 1), (words, 2), (shapes, 1), (shapes, 2), (shapes, 3)]
    return {
        tuple(tokens[i : i + n])
        for tokens, n in ngram_specs
        for i in range(len(tokens) - n + 1)
    }


def test_features_ratios_and_scores_match_reference_implementation(spark, monkeypatch):
    # The reference implementation does not hash features, so use enough bits to avoid collisions.
    monkeypatch.setattr(nbsvm, "FEATURE_BITS", 23)
    vocabulary = [
        "ab",
        "cd",
        "Ab",
        "né!",
        "42",
        "a-very-long-word-indeed",
        "a-very-long-word-indeeD",
    ]
    texts = [
        "\t ".join(
            np.random.default_rng(id_).choice(vocabulary[id_ % 2 * 2 :], id_ % 9)
        )
        for id_ in range(60)
    ]
    documents = document_table(spark, enumerate(texts))
    unhashed = list(map(plain_features, texts))
    hashed = {
        id_: set(features)
        for id_, features in documents.select(
            "doc_id", nbsvm.ngram_features(F.col("text"))
        ).collect()
    }
    assert all(
        len(hashed[a] & hashed[b]) == len(unhashed[a] & unhashed[b])
        for a, b in product(hashed, repeat=2)
    )

    model = nbsvm.fit_quality_model(
        documents, label_table(spark, [(id_, id_ % 2) for id_ in range(40)])
    )
    neg_counts, pos_counts = (
        Counter(feature for id_ in range(label, 40, 2) for feature in unhashed[id_])
        for label in (0, 1)
    )
    smoothing = 1 / min(neg_counts.total(), pos_counts.total())
    separator = model.separator
    for id_, score in (
        nbsvm.score_quality(documents, model).select("doc_id", "score").collect()
    ):
        ratios = [
            (pos_counts[feature] / pos_counts.total() + smoothing)
            / (neg_counts[feature] / neg_counts.total() + smoothing)
            for feature in unhashed[id_]
        ]
        scaled = {feature: float(separator.ratios[feature]) for feature in hashed[id_]}
        assert sorted(scaled.values()) == pytest.approx(
            sorted(map(math.log, ratios)), abs=1e-5
        )
        margin = sum(
            separator.weights[feature] * scaled[feature] for feature in scaled
        ) / (math.hypot(*scaled.values()) or 1)
        odds = math.exp(model.slope * (margin + separator.bias) + model.intercept)
        assert score == pytest.approx(odds / (1 + odds), abs=1e-5)


def test_coordinate_descent_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(nbsvm, "TOLERANCE", 1e-3)
    rng = np.random.default_rng(1)
    is_positive = rng.random(80) < 0.6
    has_feature = rng.random((80, 6)) < np.where(
        is_positive[:, None], np.linspace(0.2, 0.8, 6), np.linspace(0.8, 0.2, 6)
    )
    separator = nbsvm.fit_separator(
        list(map(np.flatnonzero, has_feature)), is_positive, cost=1.0, seed=0
    )
    assert separator.ratios[0] < 0 < separator.ratios[5] and separator.ratios[6] == 0
    scaled = has_feature * separator.ratios[:6]
    vectors = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1e-9), np.ones(80)]
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(
                0, 1 - np.where(is_positive, 1, -1) * (vectors @ weights)
            ).sum()
        )

    fitted_weights = np.append(separator.weights[:6], separator.bias)
    assert (
        objective(fitted_weights)
        < min(objective(fitted_weights + rng.normal(0, 0.03, 7)) for _ in range(3000))
        + 0.01
    )


def test_classifies_holdout_documents(documents, labels):
    scored_df = nbsvm.score_quality(
        documents, nbsvm.fit_quality_model(documents, labels)
    )
    scores = collect_dict(scored_df.select("doc_id", "score"))
    assert all(
        scores[id_] > 0.8 if id_ % 4 else scores[id_] < 0.2 for id_ in range(300, 500)
    )
    refit_model = nbsvm.fit_quality_model(
        documents.repartition(3).withColumn("source", F.lit("other")),
        labels.union(labels),
    )
    assert (
        collect_dict(
            nbsvm.score_quality(documents, refit_model).select("doc_id", "score")
        )
        == scores
    )


@pytest.mark.parametrize("bound", [{"max_examples": 40}, {"max_sample_bytes": 12_000}])
def test_training_sample_respects_size_limits(documents, labels, monkeypatch, bound):
    fit_calls = count_calls(monkeypatch, nbsvm, "fit_separator")
    nbsvm.fit_quality_model(documents, labels, **bound)
    assert 15 <= len(fit_calls[-1][0]) <= 40


@pytest.mark.parametrize(
    ("given", "score"),
    [([(1, 1), (1, 0), (2, None), (None, 1)], 0.5), ([(1, 1), (2, 1)], 0.75)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, documents, given, score
):
    scored_df = nbsvm.score_quality(
        documents, nbsvm.fit_quality_model(documents, label_table(spark, given))
    )
    assert [row.score for row in scored_df.select("score").distinct().collect()] == [
        pytest.approx(score)
    ]


def test_handles_edge_case_rows(spark, documents, labels):
    edge_case_df = with_conflicting_columns(document_table(spark, edge_case_rows()))
    edge_case_labels = label_table(spark, [(id_, 1) for id_ in range(-6, 0)])
    model = nbsvm.fit_quality_model(
        with_conflicting_columns(documents).union(edge_case_df),
        labels.union(edge_case_labels),
    )
    scored_rows = nbsvm.score_quality(edge_case_df, model).collect()
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert all(0 <= row.score <= 1 for row in scored_rows)
    filtered_rows = nbsvm.drop_low_quality(
        edge_case_df.withColumn("score", F.lit("mine")), model
    ).collect()
    assert [row.score for row in filtered_rows] == ["mine"] * sum(
        row.score >= 0.5 for row in scored_rows
    )
    assert_conflicting_columns_preserved(scored_rows + filtered_rows)
