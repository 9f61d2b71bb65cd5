"""Build the word *patterns* and their rare n-grams (*seeds*) used to search a corpus for benchmark items.

Items often share text, such as an instruction, a passage with several questions, or a fill-in-the-blank sentence.
N-grams that occur in exactly the same set of items form a *family*. A family's pattern is the item with every word
outside the family masked, and is identical across those items unless the masked spans differ in length. A shared seed
therefore needs only one alignment, however many items contain it, and the score is a lower bound for each of them.
A seed that is unique to one item triggers an alignment against the full item.

An n-gram's rarity is estimated from the corpus frequencies of its words, not from its own count, so an item that has
leaked a million times is detected as reliably as one that has leaked once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.named import named_columns
from followgraph.llm.alignment import MATCH, MISMATCH, tokenize_normalized
from followgraph.llm.batches import GOLDEN_RATIO_64, mix64
from followgraph.llm.words import bucket_indices, iter_ngram_hashes
from followgraph.plans.skew import lookup_join
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot

# Word offsets from the start of each n-gram. The last is a skip-gram that still matches if every other word is changed.
NGRAM_SHAPES = ((0, 1), (0, 1, 2), (0, 1, 2, 3), (0, 2, 4))
# Each item, and each pattern long enough to be a leak, keeps this many of its rarest n-grams even if they are common.
MIN_SEEDS = 3
COUNT_BITS = 18

ITEM_PATTERN_SCHEMA = (
    "item bigint, item_words int, strong int, words binary, seeds array<bigint>, "
    "shared boolean, template boolean, goal int, need int"
)
_ARROW_ITEM_PATTERN = pa.struct(
    {
        "item": pa.int64(),
        "item_words": pa.int32(),
        "strong": pa.int32(),
        "words": pa.binary(),
        "seeds": pa.list_(pa.int64()),
        "shared": pa.bool_(),
        "template": pa.bool_(),
        "goal": pa.int32(),
        "need": pa.int32(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Leak thresholds for alignments. A matching word scores 2; a substitution, insertion or deletion scores -1."""

    # A strong match reaches both this fraction of the item's maximum score and the score of ``min_words`` matching
    # words. Shorter items must match in full. A strong match is always a leak.
    min_similarity: float = 0.4
    min_words: int = 8
    # A weaker match is a leak if it reaches the score of this many matching words, unless it only matches a template.
    passage_words: int = 13
    # Maximum length of an item's template: the words it shares with the largest number of other items.
    template_words: int = 30
    # Minimum surprisal of a seed in bits, assuming that words occur independently.
    min_seed_bits: float = 28.0

    def strong_score(self, item_words: int) -> int:
        """Return the minimum score for a strong match."""
        max_score = MATCH * item_words
        return min(
            max_score,
            max(
                math.ceil(round(self.min_similarity * max_score, 9)),
                MATCH * self.min_words,
            ),
        )


class _Ngram(NamedTuple):
    holders: int
    family: int
    bits: float
    seed: int
    places: list[int]


def seed_candidates(
    hashes: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``NGRAM_SHAPES``, yield the n-gram hash at each position and a mask of n-grams within one text."""
    yield from list(iter_ngram_hashes(hashes, text_ids, 4))[1:]
    yield mix64(mix64(hashes[:-4] + GOLDEN_RATIO_64) + hashes[2:-2]) + hashes[
        4:
    ], text_ids[:-4] == text_ids[4:]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**COUNT_BITS, np.int64)
    for batch in batches:
        for _, words in tokenize_normalized(batch["text"]):
            np.add.at(counts, bucket_indices(words.hashes(), COUNT_BITS), 1)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "words": counts[counts > 0]}
    )


def word_surprisals(texts: DataFrame) -> np.ndarray:
    """Return word surprisal in bits, based on corpus frequency, for each of a fixed number of hash buckets."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "bucket bigint, words bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("words").alias("words")).toArrow()
    )
    counts = np.ones(2**COUNT_BITS)
    counts[totals["bucket"].to_numpy()] += totals["words"].to_numpy()
    return np.log2(counts.sum() / counts)


def _item_ngrams(words: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """Yield the hash and word positions of each n-gram in an item."""
    for shape, (ngrams, _) in zip(
        NGRAM_SHAPES, seed_candidates(words, np.zeros(len(words))), strict=True
    ):
        for start, seed in enumerate(ngrams.view(np.int64).tolist()):
            yield seed, [start + offset for offset in shape]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_lists = (
            np.frombuffer(words.as_py(), np.uint64) for words in batch["words"]
        )
        counts = [
            Counter(seed for seed, _ in _item_ngrams(words)) for words in word_lists
        ]
        rows = np.array(
            [row for item_counts in counts for row in item_counts.items()], np.int64
        ).reshape(-1, 2)
        items = np.repeat(batch["item"].to_numpy(), list(map(len, counts)))
        yield pa.record_batch({"item": items, "seed": rows[:, 0], "times": rows[:, 1]})


def _annotate_ngrams(
    words: np.ndarray, shared_ngrams: Sequence[dict], surprisals: np.ndarray
) -> Iterator[_Ngram]:
    """Yield an item's n-grams with their surprisal, the number of items containing them, and family (0 if none)."""
    ngrams = list(_item_ngrams(words))
    word_bits = surprisals[bucket_indices(words, COUNT_BITS)].tolist()
    counts = Counter(seed for seed, _ in ngrams)
    shared_by_seed = {ngram["seed"]: ngram for ngram in shared_ngrams}
    for seed, positions in ngrams:
        surprisal = sum(word_bits[pos] for pos in positions)
        if seed not in shared_by_seed:
            yield _Ngram(1, 0, surprisal, seed, positions)
        elif counts[seed] == shared_by_seed[seed]["times"]:
            yield _Ngram(
                shared_by_seed[seed]["holders"],
                shared_by_seed[seed]["family"],
                surprisal,
                seed,
                positions,
            )
        else:
            # Only some occurrences are shared and we can't tell which, so none is assigned to a family.
            yield _Ngram(shared_by_seed[seed]["holders"], 0, surprisal, seed, positions)


def _select_rarest_seeds(
    ngrams: Iterable[_Ngram], min_seeds: int, rules: LeakRules
) -> list[int]:
    ranked = sorted({(ngram.bits, ngram.seed) for ngram in ngrams}, reverse=True)
    return [
        seed
        for rank, (bits, seed) in enumerate(ranked)
        if rank < min_seeds or bits >= rules.min_seed_bits
    ]


def _build_patterns(
    words: np.ndarray, ngrams: Sequence[_Ngram], rules: LeakRules
) -> Iterator[tuple]:
    """Yield ``(strong, words, seeds, shared, template, goal, need)`` per item pattern, most widely shared first."""
    strong_score = rules.strong_score(len(words))
    weak_score = min(strong_score, MATCH * rules.passage_words)
    covered = set()
    for _, members in groupby(
        sorted((ngram for ngram in ngrams if ngram.family), reverse=True),
        lambda ngram: ngram.family,
    ):
        family = list(members)
        positions = sorted({pos for ngram in family for pos in ngram.places})
        if seeds := _select_rarest_seeds(
            family, MIN_SEEDS if len(positions) >= rules.min_words else 0, rules
        ):
            covered.update(positions)
            is_template = len(covered) <= rules.template_words
            threshold = strong_score if is_template else weak_score
            # The most that earlier patterns could add to this one's score, if together they can reach the threshold.
            max_gain = (
                (MATCH - MISMATCH) * (len(covered) - len(positions))
                if MATCH * len(covered) >= threshold
                else 0
            )
            # No word hashes to 0, so it is the sentinel for masked positions.
            pattern = np.zeros(positions[-1] + 1 - positions[0], np.uint64)
            pattern[np.subtract(positions, positions[0])] = words[positions]
            yield strong_score, pattern.tobytes(), seeds, True, is_template, threshold, threshold - max_gain
    # A full copy of an item must still be detected even if all of its n-grams are shared.
    min_item_count = min(ngram.holders for ngram in ngrams)
    seeds = _select_rarest_seeds(
        (ngram for ngram in ngrams if ngram.holders == min_item_count), MIN_SEEDS, rules
    )
    yield strong_score, words.tobytes(), (
        seeds if min_item_count == 1 else seeds[:MIN_SEEDS]
    ), False, False, weak_score, weak_score


def _extract_pattern_batches(
    batches: Iterable[pa.RecordBatch], surprisals: Broadcast, rules: LeakRules
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, word_bytes, shared_ngrams in zip(
            batch["item"].to_pylist(), batch["words"], batch["shared"], strict=True
        ):
            words = np.frombuffer(word_bytes.as_py(), np.uint64)
            ngrams = list(
                _annotate_ngrams(words, shared_ngrams.as_py() or [], surprisals.value)
            )
            rows = [
                (item, len(words), *pattern)
                for pattern in _build_patterns(words, ngrams, rules)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _ARROW_ITEM_PATTERN))


def build_item_patterns(
    items: DataFrame, surprisals: np.ndarray, rules: LeakRules
) -> Snapshot:
    """Return one row per item and ``pattern``. ``items (item, words)`` must be distinct, with at least two words each.

    Each row has the pattern's ``words`` and ``seeds``, plus score thresholds for that item. A match scoring at least
    ``goal`` is a leak. One scoring at least ``need`` may be a leak when combined with more widely shared patterns.
    """
    ngrams = items.mapInArrow(_count_ngrams, "item bigint, seed bigint, times bigint")
    ngram_stats = ngrams.groupBy("seed").agg(
        *named_columns(holders="count(1)", family="bit_xor(item)", times="min(times)")
    )
    shared_ngrams = store(ngram_stats.where("holders > 1"))
    shared_list = F.collect_list(F.struct(shared_ngrams.frame.columns)).alias("shared")
    shared_by_item = (
        lookup_join(ngrams.drop("times"), shared_ngrams, "seed")
        .groupBy("item")
        .agg(shared_list)
    )
    extract_patterns = partial(
        _extract_pattern_batches,
        surprisals=items.sparkSession.sparkContext.broadcast(surprisals),
        rules=rules,
    )
    patterns = items.join(shared_by_item, "item", "left").mapInArrow(
        extract_patterns, ITEM_PATTERN_SCHEMA
    )
    return replace_snapshot(
        shared_ngrams, patterns.withColumn("pattern", F.xxhash64("words"))
    )
