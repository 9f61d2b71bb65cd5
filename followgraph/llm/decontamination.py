"""Detect benchmark items that have leaked into training documents, verbatim or edited.

Uses seed-and-extend, as in sequence database search: item word n-grams that are too rare to occur by chance are
joined to the corpus n-grams, and the passage around each hit is aligned with Smith-Waterman.

Text shared between items is aligned once, as a pattern from :func:`build_item_patterns`, and the match is mapped to
the items whose score threshold it meets. A full item is aligned only where one of its own seeds hits, or where nearby
matches of several of its shared patterns could add up to a leak. The cost per document therefore scales with the
number of items it contains, not with the number that merely share an instruction with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.functions.named import named_columns
from followgraph.llm.alignment import (
    MATCH,
    align_candidate_passages,
    tokenize_normalized,
    hash_text_words,
)
from followgraph.llm.item_patterns import (
    LeakRules,
    build_item_patterns,
    seed_candidates,
    word_surprisals,
)
from followgraph.llm.rows import (
    KEY_TYPE,
    add_lookup_columns,
    document_key,
    filter_by_key,
)
from followgraph.llm.words import bucket_indices
from followgraph.plans.skew import join_many_to_many, lookup_join
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot

MAX_FILTER_BITS = 29

LEAKS_TYPE = "array<struct<item_id: bigint, score: int, similarity: double, first_word: int, end_word: int>>"
_PAIR_COLUMNS = ("key", "item", "item_words", "strong")
_MATCH_COLUMNS = ("score", "first_word", "end_word")


def _join_many_to_many(df: DataFrame, table: Snapshot, *keys: str) -> DataFrame:
    """Join on keys that may repeat on both sides, broadcasting ``table`` if it is small enough."""
    return (
        lookup_join(df, table, *keys)
        if table.fits_broadcast
        else join_many_to_many(df, table.frame, *keys)
    )


def _read_items(benchmark: DataFrame) -> Snapshot:
    """Return ``(item_id, words, item)``, where ``item`` is a content hash shared by ids with identical words."""

    @F.arrow_udf("binary")
    def hash_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.tobytes() for hashes in hash_text_words(texts)], pa.binary()
        )

    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        hash_words(F.make_valid_utf8("text")).alias("words"),
    )
    return store(items.distinct().withColumn("item", F.xxhash64("words"))).where(
        "length(words) div 8 >= 2"
    )


def _build_seed_bitmap(seeds: Snapshot) -> np.ndarray:
    """Build a bitmap (at most 64 MB) of the seeds' high bits, to filter out most corpus n-grams before the join."""
    bits = min(MAX_FILTER_BITS, seeds.rows.bit_length() + 9)
    slots = seeds.frame.select(F.shiftrightunsigned("seed", 64 - bits).alias("slot"))
    bitmap_words = (
        slots.groupBy(F.expr("slot >> 6 AS word"))
        .agg(F.expr("bit_or(1L << int(slot & 63)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(2 ** (bits - 6), "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _prefilter_ngrams(
    batches: Iterable[pa.RecordBatch], sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    bitmap = sieve.value
    byte_index_bits = len(bitmap).bit_length() - 1
    for batch in batches:
        candidates = []
        for chunk, words in tokenize_normalized(batch["text"]):
            text_indices = words.texts()
            for ngrams, is_complete in seed_candidates(words.hashes(), text_indices):
                bitmap_bytes = bitmap.take(bucket_indices(ngrams, byte_index_bits))
                hits = np.flatnonzero((bitmap_bytes > 0) & is_complete)
                hits = hits[
                    bitmap_bytes[hits]
                    >> (bucket_indices(ngrams[hits], byte_index_bits + 3) & 7)
                    & 1
                    > 0
                ]
                keys = batch["key"][chunk].take(text_indices[hits])
                positions = hits - words.offsets[text_indices[hits]]
                candidates.append(
                    pa.record_batch(
                        {
                            "key": keys,
                            "word": positions,
                            "seed": ngrams[hits].view(np.int64),
                        }
                    )
                )
        yield pa.concat_batches(candidates)


def _align_seed_hits(
    texts: DataFrame, item_patterns: DataFrame, patterns: Snapshot
) -> Snapshot:
    """Align each pattern against the passages around its seed hits."""
    seeds = store(
        item_patterns.selectExpr(
            "explode(seeds) AS seed", "pattern", "length(words) div 8 AS size"
        ).distinct()
    )
    prefilter = partial(
        _prefilter_ngrams,
        sieve=texts.sparkSession.sparkContext.broadcast(_build_seed_bitmap(seeds)),
    )
    ngrams = store(
        texts.mapInArrow(prefilter, f"key {KEY_TYPE}, word bigint, seed bigint")
    )
    matches = align_candidate_passages(
        texts, _join_many_to_many(ngrams.frame, seeds, "seed"), patterns
    )
    seeds.discard()
    ngrams.discard()
    return matches


def _add_chain_score_bound(matches: DataFrame, widest_gap: int) -> DataFrame:
    """Group nearby matches into chains and add ``reach``, an upper bound on each chain's combined score."""
    position_window = Window.partitionBy("key", "shared").orderBy(
        "first_word", "end_word", "pattern"
    )
    prev_end = F.max("end_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = matches.withColumn(
        "parted", F.col("first_word") - prev_end > widest_gap
    )
    chain_window = Window.partitionBy("key", "shared", "chain")
    span = F.max("end_word").over(chain_window) - F.min("first_word").over(chain_window)
    chained = with_gap_flags.withColumn(
        "chain", F.count_if("parted").over(position_window)
    )
    return chained.select(
        "key",
        "pattern",
        *_MATCH_COLUMNS,
        F.least(F.sum("score").over(chain_window), MATCH * span).alias("reach"),
    )


def _map_to_items(
    matches: DataFrame, item_patterns: Snapshot, rules: LeakRules
) -> Snapshot:
    """Join each match to the items whose score threshold it meets alone (``enough``) or could meet with its chain.

    A pattern's items are grouped by score threshold, so a match is never joined to items it cannot qualify for.
    """
    join_keys = ["pattern", "need", "goal"]
    chained = store(
        _add_chain_score_bound(matches, widest_gap=MATCH * rules.passage_words)
    )
    with_thresholds = lookup_join(
        chained.frame,
        item_patterns.derive(item_patterns.frame.select(join_keys).distinct()),
        "pattern",
    )
    candidates = replace_snapshot(
        chained, with_thresholds.where("score >= need AND reach >= goal")
    )
    pairs = _join_many_to_many(candidates.frame, item_patterns, *join_keys).selectExpr(
        *_PAIR_COLUMNS, *_MATCH_COLUMNS, "score >= goal AS enough"
    )
    return replace_snapshot(candidates, pairs, undecided="count_if(NOT enough)")


def _align_full_items(
    texts: DataFrame, pairs: DataFrame, patterns: Snapshot
) -> Snapshot:
    """Align the full item for each document-item pair where no single pattern meets the score threshold."""
    undecided = pairs.join(
        pairs.where("enough").select("key", "item").hint("merge"),
        ["key", "item"],
        "left_anti",
    )
    candidates = undecided.selectExpr(
        "key", "first_word AS word", "item AS pattern", "item_words AS size"
    )
    return align_candidate_passages(texts, candidates, patterns)


def _flag_templates(
    leaks: DataFrame, matches: DataFrame, item_patterns: Snapshot, rules: LeakRules
) -> DataFrame:
    """Add one flagged row per template match, and drop low-scoring leaks that barely extend beyond one."""
    shortest = F.min(F.struct("item_words", "item", "strong")).alias("shortest")
    templates = item_patterns.derive(
        item_patterns.frame.where("template").groupBy("pattern").agg(shortest)
    )
    passage_matches = matches.where(
        f"shared AND score >= {MATCH * rules.passage_words}"
    )
    template_matches = lookup_join(passage_matches, templates, "pattern").select(
        "key", "shortest.*", *_MATCH_COLUMNS
    )
    spans = template_matches.selectExpr(
        "key AS holder", "first_word AS opens", "end_word AS closes"
    ).hint("merge")
    residual_score = f"score - {MATCH} * greatest(0, least(end_word, closes) - greatest(first_word, opens))"
    covered_by_template = F.expr(
        f"key = holder AND score < strong AND {residual_score} < least(score, {MATCH * rules.min_words})"
    )
    remaining_leaks = leaks.join(spans, covered_by_template, "left_anti").withColumn(
        "template", F.lit(False)
    )
    return remaining_leaks.unionByName(
        template_matches.withColumn("template", F.lit(True))
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, **thresholds: float
) -> Snapshot:
    """Return ``(key, item_id, score, similarity, first_word, end_word, template)`` per matching document-item pair.

    ``benchmark`` has ``item_id`` and ``text`` columns, and ``thresholds`` are fields of :class:`LeakRules`. Case and
    punctuation are ignored. No rule depends on how many items share a passage. A template match is flagged and reported
    once, under the shortest item containing it; if it scores high enough for an item, it still counts as a leak of that
    item. A leak found through shared text alone gets that text's score. Score ties go to the earliest position.

    Documents and items are never truncated. Null or empty texts and items with fewer than two words never match, and
    duplicate rows count once. The ``alignments`` metric reports the number of alignments computed.
    """
    rules = LeakRules(**thresholds)
    texts = documents.select(
        document_key().alias("key"), F.make_valid_utf8("text").alias("text")
    )
    items = _read_items(benchmark)
    seeded_patterns = build_item_patterns(
        items.frame.drop("item_id").distinct(), word_surprisals(texts), rules
    )
    patterns = store(
        seeded_patterns.frame.groupBy("pattern").agg(
            *named_columns(words="first(words)", shared="bool_or(shared)")
        )
    )
    alignments = [_align_seed_hits(texts, seeded_patterns.frame, patterns)]
    item_patterns = replace_snapshot(
        seeded_patterns, seeded_patterns.frame.drop("words", "seeds")
    )

    pairs = _map_to_items(alignments[0].frame, item_patterns, rules)
    leaks = pairs.frame.where("enough").drop("enough")
    if pairs.metrics["undecided"]:
        alignments.append(_align_full_items(texts, pairs.frame, patterns))
        full_matches = lookup_join(
            alignments[1].frame.drop("shared"),
            item_patterns.where("NOT shared"),
            "pattern",
        )
        leaks = leaks.union(full_matches.where("score >= goal").select(leaks.columns))

    best = F.expr(
        "min(struct(template, -score AS loss, first_word, end_word, score)) AS best"
    )
    best_matches = (
        _flag_templates(leaks, alignments[0].frame, item_patterns, rules)
        .groupBy(*_PAIR_COLUMNS)
        .agg(best)
        .select(*_PAIR_COLUMNS, "best.*")
    )
    columns = (
        "key",
        "item_id",
        "score",
        f"score / ({MATCH} * item_words) AS similarity",
        "first_word",
        "end_word",
    )
    result = store(
        _join_many_to_many(
            best_matches, items.select("item", "item_id"), "item"
        ).selectExpr(*columns, "template")
    )
    for snapshot in (items, patterns, item_patterns, pairs, *alignments):
        snapshot.discard()
    return replace(
        result,
        metrics={
            **result.metrics,
            "alignments": sum(matches.rows for matches in alignments),
        },
    )


def _counts(count_templates: bool) -> Column:
    return F.lit(count_templates) | ~F.col("template")


def mark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    count_templates: bool = False,
    **thresholds: float,
) -> DataFrame:
    """Add the results of :func:`find_leaks` as ``leaks`` and ``template_matches`` arrays, sorted by item id.

    If ``count_templates`` is set, template matches are also included in ``leaks``.
    """
    match = F.struct("item_id", "score", "similarity", "first_word", "end_word")
    conditions = {
        "leaks": _counts(count_templates),
        "template_matches": F.col("template"),
    }
    aggregations = (
        F.sort_array(F.collect_list(F.when(condition, match))).alias(name)
        for name, condition in conditions.items()
    )
    leaks = find_leaks(documents, benchmark, **thresholds).frame
    empty_array = F.array().cast(LEAKS_TYPE)
    by_document = leaks.groupBy("key").agg(*aggregations)
    return add_lookup_columns(
        documents,
        document_key(),
        by_document,
        lambda lookup: {
            name: F.coalesce(lookup[name], empty_array) for name in conditions
        },
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    count_templates: bool = False,
    **thresholds: float,
) -> DataFrame:
    """Drop the rows for which :func:`mark_leaks` reports a leak, leaving the rest unchanged."""
    leaks = find_leaks(documents, benchmark, **thresholds)
    contaminated = replace_snapshot(
        leaks, leaks.frame.where(_counts(count_templates)).select("key").distinct()
    )
    return filter_by_key(
        documents, document_key(), contaminated.join_side(), keep=False
    )
