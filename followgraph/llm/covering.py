"""Cluster 64-bit fingerprints by Hamming distance, using an anchor-point similarity join.

The anchors are the codewords of a covering code: every bit string is within the covering radius of one, its *home
anchor*. If each fingerprint also probes all anchors within that radius plus the threshold, any pair within the
threshold is co-located at one of its home anchors (Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, 2012).

Over all 64 bits, a code with enough anchors would replicate each fingerprint many thousands of times. It is therefore
applied to two 31-bit blocks, with the threshold split between them: at distance 4, the first block differs by at most
2 bits or the second by at most 1. The code is the Hamming code of length 31, which has radius 1 and 2**26 codewords.
At distance 4 the replication factor is about 172, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.functions.bits import bit_mask
from followgraph.llm.batches import (
    concat_ranges,
    run_starts,
    chunk_slices,
    rebatch_by_key,
)
from followgraph.plans import settings
from followgraph.plans.skew import salt_join_keys
from followgraph.sources.tables import EDGE_SCHEMA, create_local_df

BLOCKS, BLOCK_BITS, COVERING_RADIUS = 2, 31, 1
MAX_DISTANCE = 7

# One join row costs as much as this many comparisons.
COMPARISONS_PER_ROW = 5
COMPARISONS_PER_BATCH = 2**19


def block_thresholds(max_distance: int) -> list[int]:
    """Return the distance threshold for each block, or -1 for an unused block.

    Fingerprints within ``max_distance`` are within the threshold in at least one block.
    """
    return [(max_distance + BLOCKS - block) // BLOCKS - 1 for block in range(BLOCKS)]


def _syndrome(bits: Column) -> Column:
    """Compute the Hamming syndrome, the XOR of the 1-based positions of the set bits. Anchors have syndrome 0."""

    def parity(index: int) -> Column:
        parity_mask = bit_mask(
            bit for bit in range(BLOCK_BITS) if (bit + 1) >> index & 1
        )
        return F.bit_count(bits.bitwiseAND(parity_mask)) % 2

    return reduce(
        add, (parity(index) * 2**index for index in range(BLOCK_BITS.bit_length()))
    )


def _anchor_flips(max_distance: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(block, syndrome, flips)``, where the XOR mask maps a block with that syndrome to an anchor in range."""
    for block, threshold in enumerate(block_thresholds(max_distance)):
        for weight in range(COVERING_RADIUS + threshold + 1 if threshold >= 0 else 0):
            for bits in combinations(range(BLOCK_BITS), weight):
                yield block, reduce(xor, (bit + 1 for bit in bits), 0), bit_mask(bits)


def replicate_to_anchors(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return two ``(anchor, fingerprint)`` DataFrames: the home anchor of each block, and all anchors to probe."""
    blocks = fingerprints.selectExpr(
        "fingerprint", f"explode(sequence(0, {BLOCKS - 1})) AS block"
    )
    bits = F.expr(
        f"shiftrightunsigned(fingerprint, block * {BLOCK_BITS}) & {2**BLOCK_BITS - 1}"
    )
    blocks = blocks.withColumns(
        {"bits": bits + F.col("block") * 2**BLOCK_BITS, "syndrome": _syndrome(bits)}
    )
    # Small enough to broadcast: at most 73,000 rows, at MAX_DISTANCE.
    flip_masks = create_local_df(
        fingerprints.sparkSession,
        _anchor_flips(max_distance),
        "block int, syndrome int, flips bigint",
    )

    def apply_masks(masks: DataFrame) -> DataFrame:
        joined = blocks.join(F.broadcast(masks), ["block", "syndrome"])
        return joined.selectExpr("bits ^ flips AS anchor", "fingerprint")

    return apply_masks(
        flip_masks.where(F.bit_count("flips") <= COVERING_RADIUS)
    ), apply_masks(flip_masks)


def _unite(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge linked rows with a vectorized union-find, mapping each row to the lowest row in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _compare_in_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare home rows with probe rows in each cell, and yield spanning edges for the matches, at most one per row."""
    for batch in rebatch_by_key(batches, "cell"):
        values = batch["fingerprint"].to_numpy()
        is_home = np.asarray(batch["at_home"])
        cells = np.cumsum(run_starts(batch["cell"].to_numpy()))
        home_rows, probe_rows = np.flatnonzero(is_home), np.flatnonzero(~is_home)
        starts, ends = (
            np.searchsorted(cells[probe_rows], cells[home_rows], side)
            for side in ("left", "right")
        )
        roots = np.arange(len(batch))
        for chunk in chunk_slices(
            np.append(0, np.cumsum(ends - starts)), COMPARISONS_PER_BATCH
        ):
            counts = ends[chunk] - starts[chunk]
            left = np.repeat(home_rows[chunk], counts)
            right = probe_rows[concat_ranges(starts[chunk], counts)]
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            roots = _unite(roots, left[is_match], right[is_match])
        has_edge = values != values[roots]
        yield pa.record_batch({"src": values[has_edge], "dst": values[roots[has_edge]]})


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connected components as all distinct pairs within ``max_distance``.

    Skewed anchors with too many comparisons for one task are salted across a grid of cells.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    limit = COMPARISONS_PER_ROW * settings.max_rows_per_key(fingerprints.sparkSession)
    # The input is small but fans out heavily, so repartition first to spread the replication across all tasks.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.repartition(num_partitions, "fingerprint")
    home_rows, probe_rows, salts = salt_join_keys(
        *replicate_to_anchors(repartitioned, max_distance), ["anchor"], limit
    )
    cell = F.xxhash64("anchor", *salts).alias("cell")
    replicas = home_rows.select(cell, "fingerprint", F.lit(True).alias("at_home"))
    replicas = replicas.union(probe_rows.select(cell, "fingerprint", F.lit(False)))
    by_cell = replicas.repartition("cell").sortWithinPartitions("cell")
    return by_cell.mapInArrow(
        partial(_compare_in_cells, max_distance=max_distance), EDGE_SCHEMA
    )
