"""Tests for substring deduplication against a brute-force reference that tracks every substring seen."""

import os
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from followgraph.llm import bwt, repeats, segments
from followgraph.llm.batches import byte_view
from tests.builders import collect_dict
from tests.failures import count_calls
from tests.llm import brute_force
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    document_table,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.measures import largest_partition_fraction


@pytest.mark.parametrize("limit", [1, 4, 100])
def test_lcp_array_matches_brute_force(limit):
    rng = random.Random(limit)
    for _ in range(100):
        data = bytes(
            rng.choices(b"\0a\xff"[: rng.randint(1, 3)], k=rng.randrange(40))
        ) * rng.choice([1, 9])
        suffix_array, transformed = bwt.transform(np.frombuffer(data, np.uint8), limit)
        prefixes = [data[start : start + limit] for start in suffix_array]
        assert prefixes == sorted(
            data[start : start + limit] for start in range(len(data) + 1)
        )
        expected = [
            0,
            *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)),
        ]
        assert bwt.compute_lcp_array(transformed, limit).tolist() == expected


@pytest.mark.parametrize(
    ("window", "anchor_bytes"), [(1, 1), (7, 2), (12, 12), (30, 10)]
)
def test_identical_windows_share_segment_anchor(monkeypatch, window, anchor_bytes):
    monkeypatch.setattr(segments, "CHUNK_BYTES", 17)
    monkeypatch.setattr(segments, "MAX_SEGMENT_WINDOWS", 20)
    rng = random.Random(window)
    for _ in range(100):
        texts = [
            bytes(rng.choices(b"abc", k=rng.randrange(15))) * rng.choice([1, 3, 9])
            for _ in range(3)
        ]
        columns = segments.split_into_segments(
            *byte_view(pa.array(texts)), window, anchor_bytes
        )
        anchors_by_window = defaultdict(list)
        positions = []
        for text_index, start, length, anchor in zip(*columns, strict=True):
            for offset in range(start, start + length - window + 1):
                anchors_by_window[texts[text_index][offset : offset + window]].append(
                    anchor
                )
                positions.append((text_index, offset))
        assert positions == [
            (i, offset)
            for i, text in enumerate(texts)
            for offset in range(len(text) - window + 1)
        ]
        for anchors in anchors_by_window.values():
            assert len(set(anchors)) == 1
            assert len(anchors) == 1 or list(columns[3]).count(anchors[0]) > 1

        segments_by_anchor = defaultdict(set)
        for text_index, start, length, anchor in zip(*columns, strict=True):
            segments_by_anchor[anchor].add(texts[text_index][start : start + length])
        for segment, *other_segments in segments_by_anchor.values():
            windows = [
                segment[offset : offset + window]
                for offset in range(len(segment) - window + 1)
            ]
            assert other_segments or len(set(windows)) == len(windows)


@pytest.mark.parametrize(
    ("min_bytes", "block_bytes"), [(100, 2**17), (100, 2000), (9, 600)]
)
def test_duplicate_spans_match_brute_force(spark, monkeypatch, min_bytes, block_bytes):
    passage = prose("passage", 50)
    line = prose("line", 13)
    texts = [
        f"{prose(n, 12)} {passage[n : n + 150] if n % 2 else line} {prose(-n - 99, 12)}"
        for n in range(70)
    ]
    texts += [passage] * 20 + [
        "ab" * 50,
        "é" * 51,
        "x" * 99,
        "x" * 99,
        "ha " * 3000,
        passage[:60],
        passage[60:],
    ]
    search_calls = count_calls(monkeypatch, repeats, "_search_cells")
    result_df = repeats.remove_duplicate_substrings(
        document_table(spark, list(enumerate(texts))[::-1]), min_bytes, block_bytes
    )
    expected = dict(enumerate(brute_force.find_duplicate_spans(texts, min_bytes)))
    assert collect_dict(result_df.select("doc_id", "removed", "kept_bytes")) == expected
    assert (len(search_calls) > 1) == (block_bytes < 2**17)


def test_frequent_passage_does_not_skew_partitions(
    spark, monkeypatch, large_scale_plans, fixed_partitions
):
    def place_in_cells_spy(segments, shared, original=repeats._place_in_cells):
        partition_fractions.append(
            largest_partition_fraction(cells_df := original(segments, shared))
        )
        return cells_df

    partition_fractions = []
    texts = [prose("passage")[:100]] * 300 + [prose(1)]
    monkeypatch.setattr(repeats, "_place_in_cells", place_in_cells_spy)
    result_df = repeats.remove_duplicate_substrings(
        document_table(spark, enumerate(texts))
    )
    expected = dict(enumerate(brute_force.find_duplicate_spans(texts, 100)))
    assert collect_dict(result_df.select("doc_id", "removed", "kept_bytes")) == expected
    assert max(partition_fractions) < 0.25


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (5, prose("nameless")),
        (6, prose("cut") + "é"),
        (7, prose("cut") + "è"),
        (8, "x" * 100),
    ]
    actual = repeats.remove_duplicate_substrings(
        with_conflicting_columns(document_table(spark, [*rows, (8, "y" + "x" * 100)]))
    ).collect()
    changed = Counter(
        (row.doc_id, row.kept_text)
        for row in actual
        if row.kept_text != (row.text or "")
    )
    assert changed in [
        Counter([(None, ""), (7, "�"), (8, remainder)]) for remainder in ("", "y")
    ]
    assert len(actual) == len(rows) + 1
    assert_conflicting_columns_preserved(actual)
