"""Unsupervised quality filtering: flag texts whose statistics are outliers for their language and source.

Uses only DataFrame expressions. The texts are scanned once, and all later passes read the materialized counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm import mcd
from followgraph.llm.expressions import text_or_empty
from followgraph.llm.rows import filter_by_key, row_key
from followgraph.llm.text_statistics import REPEAT_WINDOW, text_statistics
from followgraph.plans.skew import lookup_join
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot

# Each feature is a rate, defined as (count column, length column to divide by, smallest increment of the count).
# A square-root transform stabilizes the variance, so sampling noise is about the same for low and high rates.
RATE_FEATURES = (
    ("n_words", "word_chars", 1),
    ("n_symbols", "word_chars", 1),
    ("n_capitals", "word_chars", 1),
    ("n_exclamations", "word_chars", 1),
    ("n_dup_lines", "n_words", 1),
    ("n_repeat_words", "n_words", 2 * REPEAT_WINDOW),
)
SIZE = len(RATE_FEATURES)

# Each text belongs to three groups: the whole corpus (level 0), its language (1), and its language and source (2).
_EXPLODE_GROUPS_SQL = """explode(array(
    named_struct('level', 0, 'lang', string(NULL), 'source', string(NULL)),
    named_struct('level', 1, 'lang', own.lang, 'source', string(NULL)),
    named_struct('level', 2, 'lang', own.lang, 'source', own.source)
)) AS group"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a text."""

    # Base rules: reject texts with fewer words, or with a higher percentage of words in repeated n-grams.
    min_words: int = 20
    max_repeat_percent: int = 30
    # MCD support fraction: the most central fraction of a group, used to fit its estimate.
    support: float = 0.6
    # Chi-squared quantile for the outlier cutoff: this fraction of normally distributed vectors falls within it.
    level: float = 0.9999


DEFAULT_RULES = QualityRules()


def _document_key() -> Column:
    return row_key("doc_id", "lang", "source", "text")


def _fit_shrinkage_estimates(
    features: DataFrame, std_floors: list[float], support: float
) -> Snapshot:
    """Fit ``(own, center, whitening)``, shrinking each source toward its language, and that toward the corpus."""
    # Deduplicate first: duplicates add no information, and a heavily duplicated text would dominate the estimate.
    deduped = store(
        features.select("own", "key.digest", "vector", "weight")
        .distinct()
        .drop("digest")
    )
    fitted = mcd.fit_robust_estimates(
        deduped.frame.selectExpr(_EXPLODE_GROUPS_SQL, "vector", "weight"),
        SIZE,
        support,
        std_floors,
    )
    by_level = lookup_join(
        deduped.frame.select("own").distinct().selectExpr("own", _EXPLODE_GROUPS_SQL),
        fitted,
        "group",
    )
    sorted_levels = F.expr(
        "sort_array(collect_list(struct(group.level, center, covariance, trust))) AS levels"
    )
    shrunk = F.aggregate(
        F.slice("levels", 2, 2), mcd.inflate_covariance(F.col("levels")[0]), mcd.blend
    ).alias("shrunk")
    blended = (
        by_level.groupBy("own")
        .agg(sorted_levels)
        .select("own", shrunk)
        .select("own", "shrunk.*")
    )
    whitened = blended.select(
        "own", "center", mcd.whitening_matrix().alias("whitening")
    )
    estimates = replace_snapshot(fitted, whitened)
    deduped.discard()
    return estimates


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    group_key = F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    counts = documents.select(
        _document_key().alias("key"),
        group_key.alias("own"),
        text_statistics(text_or_empty()).alias("counts"),
    )
    failed_sql = f"n_words < {max(1, rules.min_words)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    mean_logs = {
        length: f"coalesce(avg(if(base_failed, NULL, ln({length}))), 0)"
        for _, length, _ in RATE_FEATURES
    }
    stats = store(
        counts.select("key", "own", "counts.*").withColumn(
            "base_failed", F.expr(failed_sql)
        ),
        **mean_logs,
    )
    typical_lengths = {
        length: round(math.exp(stats.metrics[length])) for length in mean_logs
    }

    vector = F.array(
        *(F.sqrt(F.try_divide(count, length)) for count, length, _ in RATE_FEATURES)
    )
    # Assume sampling noise explains half of the variance at the typical length, and more in shorter texts.
    weight = F.expr(
        f"if(base_failed, NULL, 2 * n_words / (n_words + {typical_lengths['n_words']}))"
    )
    features = stats.frame.withColumns({"vector": vector, "weight": weight})
    # The square root of a Poisson count has a variance of 1/4, which the weights at most double.
    std_floors = [
        math.sqrt(step / typical_lengths[length] / 2)
        for _, length, step in RATE_FEATURES
    ]
    estimates = _fit_shrinkage_estimates(
        features.where("NOT base_failed"), std_floors, rules.support
    )

    scored = lookup_join(features, estimates, "own", how="left").withColumn(
        "distance", F.sqrt(mcd.squared_distance(SIZE))
    )
    is_outlier = F.coalesce(
        F.col("distance") > math.sqrt(mcd.chi_squared_quantile(rules.level, SIZE)),
        F.lit(False),
    )
    passes_rules = ~F.col("base_failed") & ~is_outlier
    return scored.select(
        *stats.frame.drop("own").columns, "distance", passes_rules.alias("kept")
    )


def judge_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept`` for each row.

    Texts that are too short (including null and empty ones) or too repetitive fail the base rules. The rest are
    ``kept`` unless the Mahalanobis ``distance`` of their ``RATE_FEATURES`` strictly exceeds the outlier threshold.
    Texts are never truncated, and shorter texts are allowed larger deviations in their rates.

    The distance is measured from a robust estimate fitted on the texts that pass the base rules and have the same
    ``lang`` and ``source``. Null is a regular group value, and duplicate texts and rows count once. The smaller the
    group, the more its estimate shrinks toward the language estimate, which in turn shrinks toward the corpus estimate.
    A very small corpus has hardly any outliers.
    """
    scored = _apply_quality_rules(documents, rules)
    return scored.select(F.col("key.id").alias("doc_id"), *scored.drop("key").columns)


def drop_outliers(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the input rows that :func:`judge_quality` marks as ``kept``, unchanged."""
    rejected = store(
        _apply_quality_rules(documents, rules)
        .where("NOT kept")
        .select("key")
        .distinct()
    )
    return filter_by_key(documents, _document_key(), rejected.join_side(), keep=False)
