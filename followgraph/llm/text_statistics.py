"""Text statistics as DataFrame expressions whose cost is roughly linear in the text length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from followgraph.llm.expressions import WORD_PATTERN, let, extract_words

REPEAT_WINDOW = 8


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given start positions, which must be ascending."""
    lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the ascending start positions of duplicate windows in a sorted array of ``(hash, start)``."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return (F.get(windows, i - 1)["hash"] == window["hash"]) | (
            F.get(windows, i + 1)["hash"] == window["hash"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_repeated_words(words: Column) -> Column:
    """Count the words in windows that occur more than once. Windows are compared by a 64-bit hash."""

    def count_from_hashes(hashes: Column) -> Column:
        windows = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        covered_count = let(
            let(windows, _duplicate_window_starts), _count_covered_words
        )
        # Skip the sort when there are no duplicate windows, which is the common case.
        return F.when(_count_duplicates(hashes) > 0, covered_count).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for ``text``, which must not be null. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_exclamations`` (``!`` and ``?``): character counts.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in 8-word windows that occur more than once, including the first occurrence.
    """

    def build_stats(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_exclamations": F.regexp_count(text, F.lit("[!?]")),
            "n_dup_lines": _count_duplicates(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), build_stats)
