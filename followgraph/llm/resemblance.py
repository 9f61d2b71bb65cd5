"""Jaccard similarity between texts, computed over five-word shingles (Broder, 1997).

Words are split on ASCII whitespace. A text with fewer than five words has no shingles, so its similarity is always 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from followgraph.llm.batches import byte_view, mix64
from followgraph.llm.words import (
    bucket_indices,
    build_byte_mask,
    iter_ngram_hashes,
    split_words,
)

SHINGLE_WORDS = 5
SLOT_BITS = 8
# Error margin for sketch-based estimates, equal to at least six standard errors.
SKETCH_MARGIN = 0.2

_WORD_BYTES = build_byte_mask(
    bytes(value for value in range(256) if not bytes([value]).isspace())
)
_EMPTY_SLOT = np.iinfo(np.uint64).max


def _iter_shingle_hashes(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each chunk of ``texts``, yield its slice, its shingle hashes and each shingle's index into ``texts``."""
    for chunk, words in split_words(texts, _WORD_BYTES):
        text_indices = words.texts()
        *_, (ngram_hashes, is_valid) = iter_ngram_hashes(
            words.hashes(), text_indices, SHINGLE_WORDS
        )
        yield chunk, mix64(ngram_hashes[is_valid]), chunk.start + text_indices[
            : len(ngram_hashes)
        ][is_valid]


def _iter_shingle_sets(texts: pa.Array) -> Iterator[set[int]]:
    for chunk, hashes, text_indices in _iter_shingle_hashes(texts):
        boundaries = np.searchsorted(text_indices, range(chunk.start + 1, chunk.stop))
        yield from (
            set(text_hashes.tolist()) for text_hashes in np.split(hashes, boundaries)
        )


def jaccard_similarity(left_col: str, right_col: str) -> Column:
    """Compute the exact Jaccard similarity between two text columns."""

    @F.arrow_udf("double")
    def compute_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(
            _iter_shingle_sets(left_texts), _iter_shingle_sets(right_texts), strict=True
        )
        return pa.array(
            [len(left & right) / max(1, len(left | right)) for left, right in pairs],
            pa.float64(),
        )

    return compute_jaccard(left_col, right_col)


def sketch(text_col: str) -> Column:
    """Compute a one-permutation MinHash sketch of each text.

    Shingles are hashed into 256 slots. Each slot stores one byte derived from its minimum hash, or 0 if it is empty.
    """

    @F.arrow_udf("binary")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        min_hashes = np.full(len(texts) << SLOT_BITS, _EMPTY_SLOT, np.uint64)
        for _, hashes, text_indices in _iter_shingle_hashes(texts):
            np.minimum.at(
                min_hashes,
                text_indices << SLOT_BITS | bucket_indices(hashes, SLOT_BITS),
                hashes,
            )
        slot_bytes = np.where(
            min_hashes == _EMPTY_SLOT, 0, min_hashes % 255 + 1
        ).astype(np.uint8)
        return pa.array(map(bytes, slot_bytes.reshape(-1, 1 << SLOT_BITS)), pa.binary())

    return compute_sketches(text_col)


def estimate_jaccard_similarity(left_col: str, right_col: str) -> Column:
    """Estimate Jaccard similarity from two sketch columns as the match rate over slots that are non-empty in either."""

    @F.arrow_udf("double")
    def estimate_jaccard(left_sketches: pa.Array, right_sketches: pa.Array) -> pa.Array:
        left, right = (
            byte_view(column)[0].reshape(-1, 1 << SLOT_BITS)
            for column in (left_sketches, right_sketches)
        )
        non_empty = (left | right) > 0
        return pa.array(
            (non_empty & (left == right)).sum(axis=1)
            / np.maximum(1, non_empty.sum(axis=1))
        )

    return estimate_jaccard(left_col, right_col)
