"""Minimizer-based text segmentation, which puts identical substrings in segments with the same anchor.

A *window* is a substring with a fixed byte length. Its *anchor* is the minimum hash of the shorter substrings it
contains (a minimizer; Roberts et al., 2004), so it depends only on the window's bytes. A *segment* is a run of
consecutive windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from followgraph.llm.batches import GOLDEN_RATIO_64, sliding_uint64, run_starts, mix64

CHUNK_BYTES = 2**15
MAX_SEGMENT_WINDOWS = 2048


def _sliding_window_reduce(
    values: np.ndarray, width: int, wanted: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from size ``width`` to size ``wanted`` by repeated doubling."""
    while width < wanted:
        step = min(width, wanted - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes."""
    width = min(8, length)
    prefixes = sliding_uint64(data)[: len(data) - width + 1] & np.uint64(
        2 ** (8 * width) - 1
    )
    return _sliding_window_reduce(
        mix64(prefixes),
        width,
        length,
        lambda left, right: left * GOLDEN_RATIO_64 + right,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return the window offsets where the anchor changes, the new anchors, and the offsets where it recurs.

    An anchor recurs when its substring leaves the window and an identical substring replaces it as the minimizer.
    """
    events = []
    for start in range(0, len(data) - window + 1, CHUNK_BYTES):
        hashes = _rolling_hashes(
            data[start : start + CHUNK_BYTES + window], anchor_bytes
        )
        anchors = _sliding_window_reduce(
            hashes, 1, window - anchor_bytes + 1, np.minimum
        )
        changed = run_starts(anchors)
        # Chunks overlap by one window, so only the first chunk's first window counts as a change.
        changed[0] = start == 0
        recurred = (hashes[: len(anchors) - 1] == anchors[:-1]) & ~changed[1:]
        events.append(
            (
                start + np.flatnonzero(changed),
                anchors[changed],
                start + 1 + np.flatnonzero(recurred),
            )
        )
    return [np.concatenate(column) for column in zip(*events, strict=True)]


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return ``[text_index, start, length, anchor]`` arrays for segments that cover every window exactly once.

    A run in which the anchor substring recurs is split into at least two segments. So if a window occurs twice, even
    with overlap, two segments share its anchor, and a segment containing both occurrences differs from another
    segment with that anchor.
    """
    if len(data) < window:
        return [np.empty(0, np.int64)] * 4
    changes, anchors, repeats = _find_anchor_changes(data, window, anchor_bytes)
    past_last_window = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    bounds = np.sort(np.concatenate([changes, offsets, past_last_window]))
    run_start = bounds[np.searchsorted(bounds, repeats) - 1]
    bounds = np.sort(
        np.append(
            bounds,
            repeats[
                run_starts(run_start, (repeats - run_start) // MAX_SEGMENT_WINDOWS)
            ],
        )
    )
    bounds = bounds[run_starts(bounds)]
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < past_last_window[text_indices]
    text_indices = text_indices[is_valid]
    starts = bounds[:-1][is_valid]
    n_windows = np.diff(bounds)[is_valid]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    return [
        text_indices,
        starts - offsets[text_indices],
        n_windows + window - 1,
        anchors.view(np.int64),
    ]
