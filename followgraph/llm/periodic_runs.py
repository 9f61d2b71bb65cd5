"""Detect and collapse tandem repeats, which are typical of spam, broken templates and looping text generators.

A *run* is a maximal periodic span of words that is at least twice as long as its smallest period. Within a run, two
suffixes that start one period apart have a longest common prefix (LCP) that covers the distance between them.

Suffixes are merged as in Kruskal's algorithm, in descending LCP order, and each component keeps its positions sorted.
When a merge makes two positions adjacent and their distance is at most their LCP length, they belong to a run whose
smallest period is that distance. Each run is found once, at its first word, using ``n log n`` insertions for ``n``
words. Runs never span documents, so no shuffle is needed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import compress, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.llm.batches import run_starts
from followgraph.llm.rows import unique_column_name

FINDINGS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: binary>"
_ARROW_RUN = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}
)
_ARROW_FINDINGS = pa.struct({"runs": pa.list_(_ARROW_RUN), "collapsed": pa.binary()})

Run = tuple[int, int, int]


def _may_repeat(words: Sequence[bytes], ngram_size: int) -> bool:
    """Return False only if all word n-grams are distinct. This prefilter lets most texts skip suffix sorting."""
    ngrams = zip(
        *(islice(words, offset, None) for offset in range(ngram_size)), strict=False
    )
    return not run_starts(np.sort(np.fromiter(map(hash, ngrams), np.int64))).all()


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Symbols must be between 1 and ``len(symbols)``."""
    ranks, size = symbols.copy(), len(symbols)
    for power in count():
        keys = ranks * (size + 1)
        keys[: -(2**power)] += ranks[2**power :]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(run_starts(keys[order]))
        if ranks[order[-1]] == size:
            return order


def _find_common_prefixes(
    symbols: list[int], min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(LCP length, start, other start)`` for suffix array neighbors sharing at least ``min_lcp`` symbols."""
    padded = symbols + [0] * min_lcp
    array = np.array(padded)
    order = _suffix_array(array[: len(symbols)])
    starts, prev_starts = order[1:], order[:-1]
    for offset in range(min_lcp):
        equal = array[starts + offset] == array[prev_starts + offset]
        starts = starts[equal]
        prev_starts = prev_starts[equal]
    # In text order, the end position of the common prefix never decreases (Kasai et al., 2001).
    end = 0
    for start, prev_start in sorted(
        zip(starts.tolist(), prev_starts.tolist(), strict=True)
    ):
        end = max(end, start + min_lcp)
        while padded[end] == padded[prev_start + end - start]:
            end += 1
        yield end - start, start, prev_start


def _unite(small: list[int], large: list[int]) -> Iterator[tuple[int, int]]:
    """Merge the sorted positions of ``small`` into ``large`` in place, yielding the pairs that become adjacent."""
    end = len(small)
    while end:
        index, start = bisect(large, small[end - 1]), 0
        if index:
            start = bisect(small, large[index - 1], 0, end)
            yield large[index - 1], small[start]
        if index < len(large):
            yield small[end - 1], large[index]
        large[index:index], end = small[start:end], start


def find_runs(words: Sequence[bytes], min_words: int) -> list[Run]:
    """Return ``(start, length, period)`` for each run of at least ``min_words`` words, sorted by start, then period."""
    # A run's LCP length is its length minus its period, which is at least half of its length.
    min_lcp = (min_words + 1) // 2
    if not _may_repeat(words, min_lcp):
        return []
    symbols = list(map({}.setdefault, words, count(1)))
    components: dict[int, list[int]] = {}
    runs = []
    for lcp, start, other_start in sorted(
        _find_common_prefixes(symbols, min_lcp), reverse=True
    ):
        small = components.setdefault(start, [start])
        large = components.setdefault(other_start, [other_start])
        if len(small) > len(large):
            small, large = large, small
        for left, right in _unite(small, large):
            if min_words - lcp <= right - left <= lcp and (
                left == 0 or symbols[left - 1] != symbols[right - 1]
            ):
                runs.append((left, right - left + lcp, right - left))
        for position in small:
            components[position] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse_text_runs(text: bytes, min_words: int) -> tuple[list[Run], bytes]:
    # bytes.split() splits on ASCII whitespace only.
    words = text.split()
    if not (runs := find_runs(words, min_words)):
        return runs, b" ".join(words)
    keep_mask = np.ones(len(words), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return runs, b" ".join(compress(words, keep_mask.tolist()))


def collapse_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Add ``runs`` (see :func:`find_runs`) and ``collapsed_text``, in which each run is reduced to its first period.

    Words are split on ASCII whitespace and indexed from 0. The collapsed text drops each run's words after its first
    period and joins the rest with spaces. Overlapping and nested runs are all listed, so no tie-breaking is needed.

    Rows are processed independently, so duplicate rows and null IDs need no special handling. Texts are never
    truncated. A null or empty text has no runs and collapses to an empty string. Existing columns pass through unless
    they share a name with an output column, and empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    @F.arrow_udf(FINDINGS_TYPE)
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_collapse_text_runs(text.as_py() or b"", min_words) for text in texts],
            _ARROW_FINDINGS,
        )

    with_runs = documents.withColumn(
        temp_col := unique_column_name(documents),
        collapse(F.col("text").cast("binary")),
    )
    output_cols = {
        "runs": F.col(temp_col)["runs"],
        "collapsed_text": F.col(temp_col)["collapsed"].cast("string"),
    }
    return with_runs.withColumns(output_cols).drop(temp_col)
