"""Bounded longest common prefix (LCP) array of a byte block, computed from its Burrows-Wheeler transform (BWT).

The block is terminated by a sentinel that sorts before every byte, so a block of n bytes has n + 1 suffixes.
"""

from __future__ import annotations

import numpy as np

from followgraph.llm.batches import concat_ranges, run_starts


def _encode_symbols(data: np.ndarray) -> np.ndarray:
    """Map bytes to dense symbol ids starting at 1, and append the sentinel 0."""
    symbol_ids = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.uint16)
    return np.append(symbol_ids.take(data), np.uint16(0))


def _sort_by_prefix(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort suffixes by the longest prefix that can be packed into an int64 together with a position.

    Return the sorted suffix positions, their packed prefixes and the prefix length.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = (63 - position_bits) // symbol_bits
    keys = symbols.astype(np.int64)
    for shift in range(1, prefix_length):
        keys <<= symbol_bits
        keys[:-shift] |= symbols[shift:]
    keys <<= position_bits
    keys |= np.arange(size)
    keys.sort()
    return keys & (2**position_bits - 1), keys >> position_bits, prefix_length


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions sorted by at least their first ``depth`` symbols.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    A suffix's rank is the first row of its group of ties.
    """
    suffix_array, keys, sorted_depth = _sort_by_prefix(symbols)
    rows = np.arange(len(suffix_array))
    suffixes = suffix_array
    ranks = np.empty_like(suffix_array)
    while sorted_depth < depth and len(rows):
        is_group_start = run_starts(keys)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows = rows.take(tied)
        suffixes = suffixes.take(tied)
        keys = group_ranks.take(tied) * len(suffix_array) + ranks[sorted_depth:].take(
            suffixes
        )
        # The keys are already nearly sorted, which the stable sort takes advantage of.
        by_key = np.argsort(keys, kind="stable")
        keys = keys.take(by_key)
        suffixes = suffixes.take(by_key)
        suffix_array[rows] = suffixes
        sorted_depth *= 2
    return suffix_array


def transform(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the BWT, valid for searches of up to ``depth`` bytes."""
    symbols = _encode_symbols(data)
    suffix_array = _sort_suffixes(symbols, depth)
    return suffix_array, symbols.take(suffix_array - 1)


class _BackwardSearch:
    """BWT backward search: maps the suffix array interval of a string to those of its one-symbol left extensions."""

    def __init__(self, bwt: np.ndarray) -> None:
        size = len(bwt)
        by_symbol = np.argsort(bwt, kind="stable")
        counts = np.bincount(bwt)
        ends = np.cumsum(counts)
        # Per row: the LF mapping (row of the suffix one symbol longer), and the previous and next rows with its symbol.
        self._longer, self._above, self._below = np.empty((3, size), np.int32)
        self._longer[by_symbol] = np.arange(size, dtype=np.int32)
        self._above[by_symbol[1:]] = by_symbol[:-1]
        self._below[by_symbol[:-1]] = by_symbol[1:]
        self._above[by_symbol[ends - counts]] = -1
        self._below[by_symbol[ends - 1]] = size

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of all left extensions of the given disjoint intervals.

        The results are also disjoint, so sorting starts and ends separately keeps them paired.
        """
        lengths = (ends - starts).astype(np.int64)
        rows = concat_ranges(starts, lengths)
        lf_rows = self._longer.take(rows)
        first_of_symbol = self._above.take(rows) < np.repeat(starts, lengths)
        last_of_symbol = self._below.take(rows) >= np.repeat(ends, lengths)
        return (
            np.sort(lf_rows.compress(first_of_symbol)),
            np.sort(lf_rows.compress(last_of_symbol)) + 1,
        )


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each row's suffix and the previous row's suffix, capped at ``limit``.

    Uses breadth-first interval expansion (Beller, Gog, Ohlebusch and Schnattinger, 2013): if the interval of a string
    of n + 1 bytes is the first to end at a row, the LCP at that row is n. Only these intervals are extended further,
    so values are found in increasing order and the search can stop at the limit.
    """
    size = len(bwt)
    search = _BackwardSearch(bwt)
    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        starts, ends = search.extend(starts, ends)
        is_unset = lcp.take(ends) == limit
        starts = starts.compress(is_unset)
        ends = ends.compress(is_unset)
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]
