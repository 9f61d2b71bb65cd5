"""Tests for text statistics, robust estimation and quality filtering. Low-quality samples are synthetic corrupted text."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from followgraph.llm.mcd import (
    chi_squared_quantile,
    fit_robust_estimates,
    squared_distance,
)
from followgraph.llm.quality_rules import drop_outliers, judge_quality
from followgraph.llm.text_statistics import text_statistics
from followgraph.sources.tables import create_local_df
from tests.builders import collect_dict
from tests.llm import brute_force
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    document_table,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "ab\n",
        "\n",
        " \n",
        "😀#\t",
        "\xa0",
        "a b a a b b a b ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        "a " * 8,
        "a " * 9,
        "word " * 100_000,
        prose(1, 100_000) + "\n" + prose(1, 20),
    ]
    stats_df = document_table(spark, enumerate(texts)).select(
        "doc_id", text_statistics(F.col("text")).alias("counts")
    )
    result_df = stats_df.select("doc_id", "counts.*").drop(
        "n_capitals", "n_exclamations"
    )
    assert collect_dict(result_df) == dict(
        enumerate(map(brute_force.text_counts, texts))
    )


def test_chi_squared_quantiles():
    actual = [
        chi_squared_quantile(probability, dof)
        for probability, dof in ((0.95, 1), (0.5, 2), (0.975, 6))
    ]
    assert actual == pytest.approx([3.8415, 1.3863, 14.4494], abs=1e-4)


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    mixing = np.array([[10, 0, 0], [8, 6, 0], [-5, 5, 10]])
    centers = {"near": np.zeros(3), "far": np.array([500, -200, 40])}
    rows = [
        (
            group,
            (
                center
                + mixing @ rng.normal(size=3)
                + (i % 3 == 0) * np.array([40, -60, 0])
            ).tolist(),
        )
        for group, center in centers.items()
        for i in range(6000)
    ]
    vectors_df = create_local_df(
        spark,
        [*rows, *[("flat", [1.0, 2.0, 3.0])] * 9],
        "group string, vector array<double>",
    )
    estimates = collect_dict(
        fit_robust_estimates(vectors_df, 3, support=0.6)
        .select("group", "center", "whitening")
        .frame
    )
    assert estimates["flat"] == ([1, 2, 3], [[1], [0, 1], [0, 0, 1]])
    for group, center in centers.items():
        whitening = np.array(
            [np.pad(row, (0, 3 - len(row))) for row in estimates[group][1]]
        )
        assert estimates[group][0] == pytest.approx(center, abs=0.7)
        assert whitening @ mixing == pytest.approx(np.eye(3), abs=0.1)


def test_detects_strong_correlation_at_any_scale(spark):
    rng = np.random.default_rng(2)
    mixing = np.array([[1, 0], [1, 0.03]])
    scales = {"small": [1e-3, 1e-3], "plain": [1, 1], "mixed": [1e4, 1e-2]}
    rows = [
        (name, (scales[name] * (mixing @ rng.normal(size=2))).tolist())
        for name in scales
        for _ in range(3000)
    ]
    schema = "group string, vector array<double>"
    estimates_df = fit_robust_estimates(create_local_df(spark, rows, schema), 2).frame
    outliers_df = create_local_df(
        spark,
        [(name, [float(x), -float(y)]) for name, (x, y) in scales.items()],
        schema,
    )
    result_df = (
        outliers_df.join(estimates_df, "group")
        .withColumn("weight", F.lit(1))
        .select("group", F.sqrt(squared_distance(2)))
    )
    assert collect_dict(result_df) == pytest.approx(
        dict.fromkeys(scales, 2 / 0.03), rel=0.07
    )


def test_rejects_text_that_only_violates_feature_correlation(spark):
    def build_punctuated_text(seed, num_hashes, num_exclamations):
        words = enumerate(prose(seed, 200).split())
        return " ".join(
            word + "#" * (i < num_hashes) + "!" * (i < num_exclamations)
            for i, word in words
        )

    rows = [
        (id_, build_punctuated_text(id_, 20 + id_ // 2, 20 + id_ // 2 + id_ % 3))
        for id_ in range(200)
    ]
    # Each count is typical on its own, but normally the two counts are close to each other.
    rows += [
        (-1, build_punctuated_text(-1, 45, 95)),
        (-2, build_punctuated_text(-2, 95, 45)),
    ]
    quality_df = judge_quality(document_table(spark, rows))
    assert {row.doc_id for row in quality_df.where("NOT kept").collect()} == {-1, -2}


def test_source_weight_grows_gradually_and_ignores_duplicates(spark):
    sizes = [1, 2, 3, 6, 12, 24, 49, 50, 51]
    uppercase_text = prose("shouted").upper()
    rows = [(0, prose(id_, 40 + id_ % 50)) for id_ in range(900)]
    for size in sizes:
        rows += [
            (size, uppercase_text, str(size)),
            *((0, prose(n, 40 + n).upper(), str(size)) for n in range(1, size)),
        ]
    quality_df = judge_quality(
        document_table(spark, rows + [(-1, uppercase_text, "copies")] * 500)
    )
    actual = collect_dict(
        quality_df.where("doc_id <> 0").select("doc_id", "distance", "kept").distinct()
    )
    assert actual[-1] == pytest.approx(actual[1])
    assert [actual[size][1] for size in (1, 6, 12, 24, 51)] == [
        False,
        True,
        True,
        True,
        True,
    ]
    assert actual[1][0] > actual[2][0] > actual[3][0] > actual[6][0]
    assert actual[49][0] == pytest.approx(actual[50][0], abs=0.1) == actual[51][0]


def test_detects_outliers_per_source_and_language(spark, either_plan):
    def build_table_row(seed):
        return " | ".join(prose(seed).split())

    rows = [(id_, prose(id_, 30 + id_), None) for id_ in range(70)]
    rows += [(id_, build_table_row(id_), "tables") for id_ in range(100, 160)]
    rows += [(id_, prose(id_), f"small{id_ % 9}", "de") for id_ in range(200, 290)]
    rows += [(300, prose(300), "any", None)]
    outliers = [
        (-1, build_table_row(1), None),
        (-2, prose(2).upper(), None),
        (-3, prose(3), "tables"),
    ]
    outliers += [
        (-4, build_table_row(4), "small1", "de"),
        (-5, prose(5).upper(), "any", None),
    ]
    failures = [
        (-6, prose(6, 19), None),
        (-7, f"{prose(7, 16)} {prose(8, 68)} {prose(7, 16)}", None),
    ]
    quality_df = judge_quality(
        document_table(spark, rows + outliers + failures)
    ).select("doc_id", "base_failed", "kept")
    rows_by_flags = {
        (False, True): rows,
        (False, False): outliers,
        (True, False): failures,
    }
    assert collect_dict(quality_df) == {
        row[0]: flags for flags, group in rows_by_flags.items() for row in group
    }


def test_handles_edge_case_rows(spark):
    actual = drop_outliers(
        with_conflicting_columns(document_table(spark, edge_case_rows()))
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter([-4, -5, -5, -6, -6, None])
    assert_conflicting_columns_preserved(actual)
