"""Vectorized word and n-gram hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from followgraph.llm.batches import (
    GOLDEN_RATIO_64,
    byte_view,
    sliding_uint64,
    concat_ranges,
    mix64,
    chunk_slices,
)

# Process texts in chunks of about this many bytes so the working arrays stay in the CPU cache.
SLICE_BYTES = 2**18

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_mask(byte_values: bytes) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(value in byte_values for value in range(256))


@dataclass(frozen=True)
class TokenizedTexts:
    """Word boundaries for a batch of texts. The words of text ``i`` have indexes ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        if len(long_words := np.flatnonzero(lengths > 8)):
            num_extra_blocks = (lengths[long_words] - 1) // 8
            byte_offsets = 8 * concat_ranges(
                np.ones_like(num_extra_blocks), num_extra_blocks
            )
            word_ids = np.repeat(long_words, num_extra_blocks)
            blocks = windows[
                self.starts[word_ids] + byte_offsets
            ] & _LOW_BYTE_MASKS.take(lengths[word_ids] - byte_offsets, mode="clip")
            block_hashes = mix64(
                blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64
            )
            hashes[long_words] += np.add.reduceat(
                block_hashes, np.cumsum(num_extra_blocks) - num_extra_blocks
            )
        return hashes


def split_words(
    texts: pa.Array, word_byte_mask: bytes
) -> Iterator[tuple[slice, TokenizedTexts]]:
    """Tokenize texts chunk by chunk. A word is a run of bytes selected by a :func:`build_byte_mask` table."""
    all_data, all_offsets = byte_view(texts)
    for chunk in chunk_slices(all_offsets, SLICE_BYTES):
        data = all_data[all_offsets[chunk.start] : all_offsets[chunk.stop]]
        offsets = all_offsets[chunk.start : chunk.stop + 1] - all_offsets[chunk.start]
        in_word = np.frombuffer(data.tobytes().translate(word_byte_mask), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        yield chunk, TokenizedTexts(
            data, starts, ends, np.searchsorted(starts, offsets)
        )


def iter_ngram_hashes(
    hashes: np.ndarray, text_ids: np.ndarray, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``max_n``, yield the n-gram hashes and a mask of the n-grams that lie within a single text."""
    ngram_hashes = hashes
    for offset in range(max_n):
        if offset:
            ngram_hashes = mix64(ngram_hashes[:-1]) + hashes[offset:]
        yield ngram_hashes, text_ids[: len(ngram_hashes)] == text_ids[offset:]


def bucket_indices(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the top ``num_bits`` bits of each hash as its bucket index."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)
