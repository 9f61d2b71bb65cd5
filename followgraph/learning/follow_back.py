"""Logistic regression that predicts whether a follow is reciprocated within 24 hours."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.times import DAY_MICROS, micros_between, utc_day
from followgraph.operators.degrees import account_degrees
from followgraph.operators.events import is_follow
from followgraph.plans.skew import join_to_endpoints, apply_bloom_filter, lookup_join
from followgraph.plans.snapshot import store

log = logging.getLogger(__name__)

FEATURES = {
    "dst_audience": "log1p(dst_followers)",
    "dst_activity": "log1p(dst_followees)",
    "dst_is_silent": "dst_followees = 0",
    "dst_mutual_count": "log1p(dst_mutuals)",
    "dst_follow_back_rate": "dst_mutuals / (dst_followers + 1)",
    "dst_is_unknown": "dst_followers IS NULL",
    "src_audience": "log1p(src_followers)",
    "src_activity": "log1p(src_followees)",
    "already_followed_back": "back_stored",
    "is_itself_a_return": "back_since < event_time",
}


@dataclass(frozen=True)
class FollowBackModel:
    """A logistic regression on ``FEATURES``."""

    intercept: float
    weights: dict[str, float]

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``score``, the follow-back probability, to the output of :func:`build_follow_features`."""
        margin = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return features.withColumn("score", 1 / (1 + F.exp(-margin)))


def build_follow_features(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return deduplicated follow events with their ``FEATURES``. No feature leaks information from later events."""
    follows = store(
        events.where(is_follow())
        .select("event_id", "src", "dst", "event_time")
        .distinct()
    )
    reverse_follows = follows.frame.selectExpr(
        "dst AS src", "src AS dst", "event_time"
    ).union(edges.where("src <> dst").selectExpr("dst", "src", "NULL"))
    if follows.fits_broadcast:
        reverse_follows = reverse_follows.join(
            follows.join_side(), ["src", "dst"], "left_semi"
        )
    else:
        reverse_follows = apply_bloom_filter(reverse_follows, follows, "src", "dst")
    history = reverse_follows.groupBy("src", "dst").agg(
        F.min("event_time").alias("back_since"),
        F.expr("max(event_time IS NULL) AS back_stored"),
    )
    enriched = join_to_endpoints(
        follows.frame, store(account_degrees(edges).drop("follow_back_rate")), "left"
    )
    enriched = lookup_join(
        enriched, store(history), "src", "dst", how="left", skew_of=follows.frame
    )
    feature_exprs = (
        f"coalesce(double({expr}), 0) AS {name}" for name, expr in FEATURES.items()
    )
    return enriched.selectExpr("event_id", "src", "dst", "event_time", *feature_exprs)


def label_follow_backs(follows: DataFrame) -> DataFrame:
    """Add the ``returned`` label: whether a reverse follow occurs strictly later and within 24 hours.

    The label depends only on the last reverse follow of the same day and the first of the next day, so the cost
    stays linear in the number of events, even for very active pairs.
    """
    with_day = follows.withColumn("day", utc_day("event_time"))
    stack_expr = "stack(2, day, event_time, NULL, day - 1, NULL, event_time) AS (day, same_day, next_day)"
    reverse_by_day = with_day.selectExpr(
        "dst AS src", "src AS dst", stack_expr
    ).groupBy("src", "dst", "day")
    daily_bounds = store(
        reverse_by_day.agg(
            F.max("same_day").alias("same_day"), F.min("next_day").alias("next_day")
        )
    )
    is_reciprocated = (F.col("same_day") > F.col("event_time")) | (
        micros_between("event_time", "next_day") <= DAY_MICROS
    )
    joined = lookup_join(with_day, daily_bounds, "src", "dst", "day", how="left")
    return joined.select(
        *follows.columns, F.coalesce(is_reciprocated, F.lit(False)).alias("returned")
    )


def train_follow_back_model(
    labeled: DataFrame, max_iterations: int = 200
) -> FollowBackModel:
    """Fit the model. If either class has no examples, fall back to predicting the smoothed follow-back rate."""
    examples = store(
        labeled.selectExpr(*FEATURES, "double(returned) AS label"),
        returns="count_if(label = 1)",
    )
    num_positives = examples.metrics["returns"]
    if num_positives in (0, examples.rows):
        return FollowBackModel(
            math.log((num_positives + 1) / (examples.rows - num_positives + 1)), {}
        )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples.frame
    )
    model = LogisticRegression(
        regParam=1 / examples.rows, maxIter=max_iterations, tol=1e-4
    ).fit(vectors)
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "the follow-back model has not converged after %d iterations",
            max_iterations,
        )
    return FollowBackModel(
        model.intercept,
        dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)),
    )


def predict_follow_backs(
    edges: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on follows before ``cutoff`` and score those at or after it, returning ``(event_id, src, dst, score)``.

    Follows in the last 24 hours before the cutoff are excluded from training because their labels aren't known yet.
    """
    features = store(build_follow_features(edges, events)).frame.withColumn(
        "cutoff", F.lit(cutoff)
    )
    labeled = label_follow_backs(features.where("event_time < cutoff"))
    model = train_follow_back_model(
        labeled.where(micros_between("event_time", "cutoff") > DAY_MICROS)
    )
    return model.score(features.where("event_time >= cutoff")).select(
        "event_id", "src", "dst", "score"
    )
