"""Word-level Smith-Waterman alignment of patterns against candidate passages.

Each text is tokenized once, regardless of the number of patterns, and only the requested word blocks are emitted. Each
(text, pattern) pair then gets its own row, so a page that contains an entire benchmark is spread across many tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.llm.rows import KEY_TYPE
from followgraph.llm.words import TokenizedTexts, build_byte_mask, split_words
from followgraph.plans.skew import lookup_join
from followgraph.plans.snapshot import Snapshot, store

MATCH, MISMATCH, GAP = 2, -1, -1
BLOCK_WORDS = 32

MATCH_SCHEMA = f"key {KEY_TYPE}, pattern bigint, shared boolean, score int, first_word int, end_word int"

_WORD_BYTES = build_byte_mask(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
# Punctuation and spaces from Latin-1, the General Punctuation block, and CJK scripts.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"


def tokenize_normalized(texts: pa.Array) -> Iterator[tuple[slice, TokenizedTexts]]:
    """Lowercase the texts, strip punctuation, and tokenize them with :func:`split_words`."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _WORD_BYTES,
    )


def hash_text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's word hashes, using :func:`tokenize_normalized`. Tables store these arrays as binary."""
    for _, words in tokenize_normalized(texts):
        yield from np.split(words.hashes(), words.offsets[1:-1])


def _find_best_alignment_end(
    pattern: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in the pattern and the passage."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    passage_words = set(passage.tolist())
    row_max = False
    for pattern_end, word in enumerate(pattern.tolist(), 1):
        if not row_max and word not in passage_words:
            continue
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH),
            np.maximum(row[1:] + GAP, 0),
        )
        # With a linear gap penalty, the recurrence along a row reduces to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if (row_max := int(row[end := int(row.argmax())])) > best[0]:
            best = row_max, pattern_end, end
    return best


def smith_waterman(pattern: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end word offsets in the passage. Uses linear memory."""
    score, pattern_end, end = _find_best_alignment_end(pattern, passage)
    _, _, length = _find_best_alignment_end(
        pattern[:pattern_end][::-1], passage[:end][::-1]
    )
    return score, end - length, end


def _extract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [
            words[block_id * BLOCK_WORDS : (block_id + 1) * BLOCK_WORDS].tobytes()
            for words, block_ids in zip(
                hash_text_words(batch["text"]), batch["blocks"].to_pylist(), strict=True
            )
            for block_id in block_ids
        ]
        keys = batch["key"].take(batch["blocks"].value_parent_indices())
        yield pa.record_batch(
            {
                "key": keys,
                "block": batch["blocks"].flatten(),
                "held": pa.array(blocks, pa.binary()),
            }
        )


def _align_in_blocks(
    pattern: bytes, blocks: list[dict]
) -> Iterator[tuple[int, int, int]]:
    for _, consecutive in groupby(
        enumerate(blocks), lambda item: item[1]["block"] - item[0]
    ):
        block_ids, chunks = zip(
            *(block.values() for _, block in consecutive), strict=True
        )
        score, start, end = smith_waterman(
            *(np.frombuffer(words, np.uint64) for words in (pattern, b"".join(chunks)))
        )
        yield score, block_ids[0] * BLOCK_WORDS + start, block_ids[
            0
        ] * BLOCK_WORDS + end


def _align_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        matches = [
            (row_index, *match)
            for row_index, (pattern, blocks) in enumerate(
                zip(batch["words"], batch["blocks"], strict=True)
            )
            for match in _align_in_blocks(pattern.as_py(), blocks.as_py())
        ]
        row_indices, scores, starts, ends = np.array(matches, np.int32).T.copy()
        passthrough = {
            name: batch[name].take(row_indices) for name in ("key", "pattern", "shared")
        }
        yield pa.record_batch(
            {**passthrough, "score": scores, "first_word": starts, "end_word": ends}
        )


def align_candidate_passages(
    texts: DataFrame, candidates: DataFrame, patterns: Snapshot
) -> Snapshot:
    """Return each pattern's best match in each of its candidate passages of ``texts (key, text)``, as ``MATCH_SCHEMA``.

    Each row of ``candidates (key, word, pattern, size)`` defines a search window of ``2 * size`` words on either side of
    ``word`` for one of ``patterns (pattern, words, shared)``. Overlapping windows are merged into one passage.
    """
    bounds = (
        f"greatest(word - 2 * size, 0) div {BLOCK_WORDS} AS low",
        f"(word + 2 * size) div {BLOCK_WORDS} AS high",
    )
    block_ranges = candidates.selectExpr("key", "pattern", *bounds).distinct()
    required_blocks = store(
        block_ranges.selectExpr(
            "key", "pattern", "explode(sequence(low, high)) AS block"
        ).distinct()
    )
    blocks_by_text = store(
        required_blocks.frame.groupBy("key").agg(F.collect_set("block").alias("blocks"))
    )
    extracted = texts.join(blocks_by_text.join_side(), "key").mapInArrow(
        _extract_blocks, f"key {KEY_TYPE}, block bigint, held binary"
    )
    blocks = (
        extracted.where("length(held) > 0")
        .dropDuplicates(["key", "block"])
        .hint("merge")
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "held"))).alias(
        "blocks"
    )
    pairs = (
        required_blocks.frame.join(blocks, ["key", "block"])
        .groupBy("key", "pattern")
        .agg(sorted_blocks)
    )
    with_words = lookup_join(
        pairs, patterns, "pattern", skew_of=required_blocks.frame, spread_by=["key"]
    )
    matches = store(with_words.mapInArrow(_align_pairs, MATCH_SCHEMA))
    required_blocks.discard()
    blocks_by_text.discard()
    return matches
