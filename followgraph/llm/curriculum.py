"""Mix data sources according to weights that change during training, using only DataFrame expressions.

Training runs from time 0 to time 1. Each source has a *schedule*: weights at evenly spaced times, linearly
interpolated. The schedule's total integral determines the source's target word count, and its integral up to a given
time determines how many words have been consumed by then. Each source's documents are put in a seeded random order that
repeats every epoch, and each is scheduled at the time when the source's cumulative word count reaches its midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.functions.constants import double_array
from followgraph.functions.draws import uniform_draw
from followgraph.llm.expressions import let, text_or_empty, extract_words
from followgraph.llm.rows import add_lookup_columns, row_key, unique_column_name
from followgraph.plans import settings
from followgraph.plans.skew import lookup_join, add_global_row_number
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot

Schedule = Sequence[float]
# Maps the ``source`` and ``place`` (the source's index in ascending order) columns to a schedule array.
ScheduleRule = Callable[[Column, Column], Column]

BUCKETS_PER_PARTITION = 2


def _schedule_literal(schedule: Schedule) -> str:
    if not schedule or not all(0 <= weight < math.inf for weight in schedule):
        raise ValueError(
            "a schedule needs at least one weight, and none may be negative"
        )
    return double_array(schedule if len(schedule) > 1 else [*schedule, *schedule])


def assign_by_name(
    schedules: Mapping[str | None, Schedule], default: Schedule = (0,)
) -> ScheduleRule:
    """Return a rule that looks up schedules by source name, falling back to ``default``."""
    literals = {
        name: _schedule_literal(schedule) for name, schedule in schedules.items()
    }
    default_literal = _schedule_literal(default)

    def rule(source: Column, _: Column) -> Column:
        return F.coalesce(
            *(
                F.when(source.eqNullSafe(name), F.expr(literal))
                for name, literal in literals.items()
            ),
            F.expr(default_literal),
        )

    return rule


def assign_round_robin(*schedules: Schedule) -> ScheduleRule:
    """Return a rule that assigns schedules round-robin to sources in code point order, nulls last."""
    literals = [_schedule_literal(schedule) for schedule in schedules]
    return lambda _, source_index: F.array(*map(F.expr, literals))[
        (source_index % len(literals)).cast("int")
    ]


def _cumulative_areas(weights: Column) -> Column:
    """Compute the cumulative integral of a schedule at each of its time points."""
    steps = F.size(weights) - 1

    def add_trapezoid(areas: Column, step: Column) -> Column:
        return F.array_append(
            areas, areas[step] + (weights[step] + weights[step + 1]) / (2 * steps)
        )

    return F.aggregate(
        F.sequence(F.lit(0), steps - 1), F.array(F.lit(0.0)), add_trapezoid
    )


def _inverse_cdf(share: Column, weights: Column, areas: Column) -> Column:
    """Return the time at which a schedule's integral exceeds the fraction ``share`` (less than 1) of its total."""
    target_area = share * F.element_at(areas, -1)
    steps = F.size(weights) - 1

    def solve_segment(step: Column) -> Column:
        # Solve weight * x + slope * x**2 / 2 = remaining, in a form that is also valid when the slope is 0.
        weight = weights[step]
        slope = weights[step + 1] - weights[step]
        remaining = (target_area - areas[step]) * steps
        sqrt_discriminant = F.sqrt(
            F.greatest(weight * weight + 2 * slope * remaining, F.lit(0.0))
        )
        return (
            step
            + F.coalesce(
                F.try_divide(2 * remaining, weight + sqrt_discriminant), F.lit(0.0)
            )
        ) / steps

    return let(
        F.least(F.size(F.filter(areas, lambda area: area <= target_area)), steps) - 1,
        solve_segment,
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight that meet the budget, with each source capped at its ``supply``.

    Uses water-filling: each iteration finds the capped sources and redistributes the remaining budget to the others.
    """
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= F.col("supply")
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("supply"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _compute_source_targets(
    word_counts: DataFrame, schedule: ScheduleRule, budget: float, max_epochs: int
) -> Snapshot:
    """Return ``(origin, documents, source_size, weights, areas, target)`` for each source."""
    totals = store(
        word_counts.groupBy("origin").agg(
            F.count("*").alias("documents"), F.sum("words").alias("source_size")
        )
    )
    numbered = add_global_row_number(
        totals.frame, F.col("origin.source").asc_nulls_last()
    )
    sources = numbered.frame.withColumn(
        "weights", schedule(F.col("origin.source"), F.col("place"))
    ).drop("place")
    sources = replace_snapshot(
        totals, sources.withColumn("areas", _cumulative_areas(F.col("weights")))
    )
    numbered.discard()
    weight = F.element_at("areas", -1)
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight = _solve_words_per_weight(
        sources.frame.withColumns({"weight": weight, "supply": max_words}), budget
    )
    return replace_snapshot(
        sources,
        sources.frame.withColumn(
            "target", F.least(weight * words_per_weight, max_words)
        ),
    )


def _add_word_offsets(word_counts: Snapshot, sources: Snapshot, seed: int) -> DataFrame:
    """Add the source columns and ``words_before``, each document's word offset in its source's random order.

    Each source is range-bucketed by its random sort key, so no single task computes a whole source's running total.
    """
    spark = word_counts.frame.sparkSession
    target_buckets = BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_bucket = max(
        1, min(settings.max_rows_per_key(spark), word_counts.rows // target_buckets)
    )
    docs = lookup_join(
        word_counts.frame, sources.select("origin", "documents"), "origin"
    )
    bucket = F.floor(F.col("draw") * F.ceil(F.col("documents") / rows_per_bucket))
    docs = (
        docs.withColumn("draw", uniform_draw(seed, "key"))
        .withColumn("piece", bucket)
        .drop("documents")
    )

    def sum_preceding_words(*partition_cols: str, order: Sequence[str]) -> Column:
        return F.sum("words").over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        ) - F.col("words")

    buckets = docs.groupBy("origin", "piece").agg(F.sum("words").alias("words"))
    buckets = buckets.select(
        "origin",
        "piece",
        sum_preceding_words("origin", order=["piece"]).alias("before_piece"),
    )
    joined = docs.join(buckets.join(sources.frame, "origin"), ["origin", "piece"])
    return joined.withColumn(
        "words_before",
        F.col("before_piece")
        + sum_preceding_words("origin", "piece", order=["draw", "key"]),
    )


def schedule_documents(
    documents: DataFrame,
    schedule: ScheduleRule,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, ``source_size``, source ``target`` and training ``positions``.

    ``budget`` times the total word count is allocated to sources in proportion to their schedule integrals. Each target
    is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources. A source
    misses its target by at most half a document, and repeat counts within a source differ by at most one. The result
    is deterministic regardless of row order or partitioning.

    A null source is treated as a separate source. Null or empty text has size 0 and no positions. Rows with the same
    id, source and text are all counted, and are included or excluded together. Documents are never truncated: one is
    included in full if the target is strictly greater than its midpoint offset.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    key = row_key("doc_id", "source", "text")
    # Wrap the source in a struct to make it a null-safe join key.
    rows = documents.select(
        key, F.struct("source"), F.size(extract_words(text_or_empty())).cast("bigint")
    )
    rows = rows.toDF("key", "origin", "size")
    word_counts = store(
        rows.groupBy("key", "origin", "size").agg(F.sum("size").alias("words")),
        words="sum(words)",
    )
    sources = _compute_source_targets(
        word_counts.frame,
        schedule,
        budget * (word_counts.metrics["words"] or 0),
        max_epochs,
    )

    def midpoint_offset(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("words_before") + F.col("words") / 2

    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)), midpoint_offset
    )
    selected_midpoints = F.filter(
        midpoints, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        selected_midpoints,
        lambda offset: _inverse_cdf(
            offset / F.col("target"), F.col("weights"), F.col("areas")
        ),
    )
    output_cols = ["size", "source_size", "target", "positions"]
    plan = store(
        _add_word_offsets(word_counts, sources, seed)
        .withColumn("positions", positions)
        .select("key", *output_cols)
    )
    word_counts.discard()
    sources.discard()
    return add_lookup_columns(
        documents,
        key,
        plan.frame,
        lambda lookup: {name: lookup[name] for name in output_cols},
    )


def training_order(scheduled: DataFrame) -> DataFrame:
    """Explode the output of :func:`schedule_documents` to one row per occurrence, with ``epoch`` and ``position``.

    Rows are globally sorted by position, source and id, so the output files can be read sequentially.
    """
    temp_col = unique_column_name(scheduled)
    occurrences = F.transform(
        "positions",
        lambda position, epoch: F.struct(
            epoch.alias("epoch"), position.alias("position")
        ),
    )
    rows = scheduled.withColumn(temp_col, F.explode(occurrences))
    rows = rows.withColumns(
        {name: F.col(temp_col)[name] for name in ("epoch", "position")}
    ).drop(temp_col, "positions")
    return rows.orderBy("position", "source", "doc_id")
