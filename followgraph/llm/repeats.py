"""Exact substring deduplication using suffix arrays built over blocks of the corpus.

A suffix array over a large corpus does not fit in one task, and arbitrary sharding misses duplicates across shards.
Texts are therefore split into segments such that identical substrings fall in segments with the same anchor:

1. Count segments per anchor without shuffling any text. A segment with a unique anchor contains no duplicates.
2. Shuffle the remaining segments by anchor and pack them into small blocks. In each block, interval expansion on the
   Burrows-Wheeler transform finds suffixes with a common prefix of the minimum length; all but the first occurrence
   are duplicates.
3. If an anchor's segments do not fit in one block, salt it across several buckets (the ``cell`` column). The first
   occurrences from each bucket are reprocessed with longer, more selective anchors until no anchor needs salting.

Hashes are only used for partitioning. Substring equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.batches import (
    byte_view,
    concat_ranges,
    run_starts,
    chunk_slices,
    rebatch_by_key,
)
from followgraph.llm.bwt import compute_lcp_array, transform
from followgraph.llm.expressions import let, text_or_empty
from followgraph.llm.rows import KEY_TYPE, add_lookup_columns, document_key
from followgraph.llm.segments import split_into_segments
from followgraph.plans.skew import HotKeys
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot

SEGMENT_COLUMNS = ["key", "start", "length", "anchor"]
SEGMENT_SCHEMA = f"key {KEY_TYPE}, start int, length int, anchor bigint"
FINDING_SCHEMA = f"key {KEY_TYPE}, start int, end int, undecided binary"
SPANS_TYPE = "array<struct<start: int, end: int>>"
NOWHERE = np.iinfo(np.int64).max


def _list_segments(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_indices, starts, lengths, anchors = split_into_segments(
            *byte_view(batch["data"]), window, anchor_bytes
        )
        columns = [
            batch["key"].take(text_indices),
            starts.astype(np.int32),
            lengths.astype(np.int32),
            anchors,
        ]
        yield pa.record_batch(columns, names=SEGMENT_COLUMNS)


def _resegment_unresolved(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split unresolved spans into new segments and yield them with their bytes."""
    for batch in batches:
        data, offsets = byte_view(batch["undecided"])
        rows, shifts, lengths, anchors = split_into_segments(
            data, offsets, window, anchor_bytes
        )
        starts = batch["start"].to_numpy()[rows] + shifts
        payloads = [
            data[pos:][:length].tobytes()
            for pos, length in zip(offsets[rows] + shifts, lengths, strict=True)
        ]
        columns = [
            batch["key"].take(rows),
            starts.astype(np.int32),
            lengths.astype(np.int32),
            anchors,
        ]
        yield pa.record_batch(
            [*columns, pa.array(payloads, pa.binary())],
            names=[*SEGMENT_COLUMNS, "data"],
        )


def _shared_anchors(segments: DataFrame, block_bytes: int) -> Snapshot:
    """Return ``(anchor, segments, cells)`` for anchors shared by more than one segment."""
    aggregates = F.count("*").alias("segments"), F.ceil(
        F.sum("length") / block_bytes
    ).alias("cells")
    return store(segments.groupBy("anchor").agg(*aggregates).where("segments > 1"))


def _place_in_cells(segments: DataFrame, shared: Snapshot) -> DataFrame:
    """Assign each segment with a shared anchor to a ``cell``; ``spread`` flags anchors salted across several cells."""
    # Passages common to many texts produce hot anchor keys, and the full anchor table is too large to broadcast.
    joined = HotKeys(shared.frame, "anchor", counted="segments").join(
        segments, shared.frame.hint("merge")
    )
    cell = F.xxhash64("anchor", F.pmod(F.xxhash64("key", "start"), F.col("cells")))
    return joined.withColumns({"cell": cell, "spread": F.col("cells") > 1}).drop(
        "anchor", "segments", "cells"
    )


def _document_ranks(keys: pa.StructArray) -> np.ndarray:
    """Return the dense rank of each key, ordered by id (nulls last) and then by digest."""
    ids = keys.field("id")
    columns = [
        np.asarray(column)
        for column in (keys.field("digest"), ids.fill_null(0), ids.is_null())
    ]
    order = np.lexsort(columns)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_starts(*(column[order] for column in columns)))
    return ranks


def _min_window_positions(
    segments: pa.Array, window_positions: np.ndarray, window: int
) -> np.ndarray:
    """For each window in the segments, return the minimum corpus position among identical windows."""
    data, offsets = byte_view(segments)
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    # Windows that cross a segment boundary are artifacts of concatenation, so they keep the sentinel position.
    positions = np.full(len(data) + 1, NOWHERE)
    positions[starts] = window_positions
    suffixes, bwt = transform(data, window)
    groups = np.flatnonzero(compute_lcp_array(bwt, window) < window)
    min_pos = np.empty_like(positions)
    min_pos[suffixes] = np.repeat(
        np.minimum.reduceat(positions.take(suffixes), groups),
        np.diff(groups, append=len(positions)),
    )
    return min_pos.take(starts)


def _has_earlier_occurrence(block: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a mask of the windows that have a duplicate in this block at an earlier corpus position."""
    # Deduplicate identical segments and index each once, at its earliest position.
    _, unique_indices, inverse = np.unique(
        block["content"].to_numpy(), return_index=True, return_inverse=True
    )
    positions = (_document_ranks(block["key"]) << 32) + block["start"].to_numpy()
    first_positions = np.full(len(unique_indices), NOWHERE)
    np.minimum.at(first_positions, inverse, positions)

    segments = block.select(["cell", "spread", "data"]).take(unique_indices)
    n_windows = np.diff(byte_view(segments["data"])[1]) - window + 1
    min_pos = concat_ranges(first_positions, n_windows)
    # As in step 1, skip segments that do not share their anchor with a different segment.
    _, cell_indices, cell_sizes = np.unique(
        segments["cell"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_candidate = (cell_sizes[cell_indices] > 1) | np.asarray(segments["spread"])
    window_mask = np.repeat(is_candidate, n_windows)
    min_pos[window_mask] = _min_window_positions(
        segments["data"].filter(is_candidate), min_pos[window_mask], window
    )
    first_windows = np.cumsum(n_windows) - n_windows
    return min_pos.take(
        concat_ranges(first_windows[inverse], n_windows[inverse])
    ) < concat_ranges(positions, n_windows[inverse])


def _find_repeats_in_block(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return a block's duplicate spans, plus unresolved spans (with their bytes) to check against other cells."""
    is_duplicate = _has_earlier_occurrence(block, window)
    data, offsets = byte_view(block["data"])
    first_windows = offsets[:-1] - (window - 1) * np.arange(len(block))
    is_run_start = run_starts(is_duplicate)
    is_run_start[first_windows] = True
    run_offsets = np.flatnonzero(is_run_start)
    lengths = np.diff(run_offsets, append=len(is_duplicate)) + window - 1
    rows = np.searchsorted(first_windows, run_offsets, "right") - 1
    should_emit = is_duplicate[run_offsets] | np.asarray(block["spread"])[rows]
    run_offsets = run_offsets[should_emit]
    lengths = lengths[should_emit]
    rows = rows[should_emit]

    shifts = run_offsets - first_windows[rows]
    unresolved: list[bytes | None] = [None] * len(rows)
    for i in np.flatnonzero(~is_duplicate[run_offsets]):
        unresolved[i] = data[offsets[rows[i]] + shifts[i] :][: lengths[i]].tobytes()
    starts = block["start"].to_numpy()[rows] + shifts
    return pa.record_batch(
        {
            "key": block["key"].take(rows),
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
            "undecided": pa.array(unresolved, pa.binary()),
        }
    )


def _find_repeats_in_batches(
    batches: Iterable[pa.RecordBatch], window: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        # Dictionary indices follow first appearance, so their running max gives the cumulative distinct byte count.
        encoded = batch["data"].dictionary_encode()
        distinct_bytes = byte_view(encoded.dictionary)[1][
            np.append(0, np.maximum.accumulate(encoded.indices) + 1)
        ]
        indexed = batch.append_column("content", encoded.indices)
        cell_offsets = np.append(
            np.flatnonzero(run_starts(batch["cell"].to_numpy())), len(batch)
        )
        for block in chunk_slices(distinct_bytes[cell_offsets], block_bytes):
            yield _find_repeats_in_block(
                indexed[cell_offsets[block.start] : cell_offsets[block.stop]], window
            )


def _search_cells(segments: DataFrame, window: int, block_bytes: int) -> Snapshot:
    by_cell = (
        segments.select("cell", "spread", "key", "start", "data")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    search = partial(_find_repeats_in_batches, window=window, block_bytes=block_bytes)
    return store(
        by_cell.mapInArrow(search, FINDING_SCHEMA), undecided="count(undecided)"
    )


def _extract_segment_bytes(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """Explode each text's ``segments`` array into one row per segment, with its bytes in ``data``."""

    def attach_bytes(data: Column) -> Column:
        return F.transform(
            "segments",
            lambda s: s.withField("data", F.substr(data, s["start"] + 1, s["length"])),
        )

    return (
        texts.dropDuplicates(["key"])
        .join(wanted, "key")
        .select("key", F.inline(let(F.col("data"), attach_bytes)))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted, and no span may contain another."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1)["end"] < span["start"])
    )
    closing = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i + 1)["start"] > span["end"], F.lit(True)
        ),
    )
    return F.zip_with(
        opening, closing, lambda first, last: first.withField("end", last["end"])
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, block_bytes: int
) -> Snapshot:
    """Return ``(key, spans)`` for each text that contains a duplicate substring."""
    segments = texts.mapInArrow(
        partial(_list_segments, window=window, anchor_bytes=anchor_bytes),
        SEGMENT_SCHEMA,
    )
    segment_set = F.collect_set(F.struct("start", "length", "cell", "spread")).alias(
        "segments"
    )
    shared = _shared_anchors(segments, block_bytes)
    segments_by_key = replace_snapshot(
        shared, _place_in_cells(segments, shared).groupBy("key").agg(segment_set)
    )
    # Adjacent segments overlap and compress well, and materializing them releases the texts' shuffle data.
    candidates = replace_snapshot(
        segments_by_key, _extract_segment_bytes(segments_by_key.frame, texts)
    )
    levels = [_search_cells(candidates.frame, window, block_bytes)]
    candidates.discard()
    while levels[-1].metrics["undecided"]:
        anchor_bytes = window - (window - anchor_bytes) // 4
        split = partial(_resegment_unresolved, window=window, anchor_bytes=anchor_bytes)
        pending = (
            levels[-1]
            .frame.where("undecided IS NOT NULL")
            .mapInArrow(split, f"{SEGMENT_SCHEMA}, data binary")
        )
        shared = _shared_anchors(pending, block_bytes)
        levels.append(
            _search_cells(_place_in_cells(pending, shared), window, block_bytes)
        )
        shared.discard()

    duplicates = reduce(DataFrame.union, (level.frame for level in levels)).where(
        "undecided IS NULL"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    spans = store(
        duplicates.groupBy("key").agg(let(sorted_spans, _merge_spans).alias("spans"))
    )
    for level in levels:
        level.discard()
    return spans


def _remove_spans(spans: Column, data: Column) -> Column:
    """Return ``data`` with the given byte spans removed."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, block_bytes: int = 2**17
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    An occurrence is earlier if it is in a document with a lower id, or starts at a lower offset in the same document,
    even if the two overlap. Matches never cross documents and are evaluated on the original input, not on the text
    left after removal. Null ids sort last, and different texts with the same id are ordered by hash. Identical rows
    do not count as duplicates of each other. Nothing is removed from texts that are null, empty or shorter than
    ``min_bytes``, and long texts are searched without truncation.

    Adds ``removed`` (the merged ``(start, end)`` byte ranges, end exclusive), ``kept_bytes`` and ``kept_text``, in
    which partially removed characters become U+FFFD. ``block_bytes`` is the approximate amount of text a task indexes
    at once and does not affect the result.
    """
    if min_bytes < 1 or block_bytes < 4 * min_bytes:
        raise ValueError(
            "min_bytes must be positive, and block_bytes at least four times as much"
        )
    data = text_or_empty().cast("binary")
    texts = documents.select(document_key().alias("key"), data.alias("data"))
    # Anchor length is a trade-off: longer anchors match by chance less often, shorter ones produce fewer segments.
    spans = _find_repeated_spans(texts, min_bytes, max(1, min_bytes // 3), block_bytes)

    def build_columns(match: Column) -> dict[str, Column]:
        removed = F.coalesce(match["spans"], F.array().cast(SPANS_TYPE))
        return {
            "removed": removed,
            "kept_bytes": let(data, partial(_remove_spans, removed)),
        }

    cleaned = add_lookup_columns(documents, document_key(), spans.frame, build_columns)
    return cleaned.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
