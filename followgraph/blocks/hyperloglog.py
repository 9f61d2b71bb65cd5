"""NumPy HyperLogLog registers that produce the same estimates as Spark's ``hll_sketch_agg`` sketches.

Spark uses Apache DataSketches, which hashes each id to a *coupon* made of an address and a rank. The low bits of the
address select a register, and each register stores its maximum rank. A sparse sketch (one with few coupons) counts its
coupons directly instead of using registers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 26
RANK_BITS = 6
SEED = 9001
# The preamble of a serialized sketch contains every field needed to compute its estimate.
PREAMBLE_DTYPE = np.dtype(
    {
        "names": ["kind", "harmonic", "empty"],
        "formats": ["8u1", "<f8", "<i4"],
        "offsets": [0, 16, 32],
        "itemsize": 40,
    }
)


def _fmix64(words: np.ndarray) -> np.ndarray:
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        words = (words ^ words >> 33) * multiplier
    return words ^ words >> 33


def compute_coupons(ids: np.ndarray) -> np.ndarray:
    """Compute each id's coupon (address bits followed by rank bits) from the two halves of its MurmurHash3."""
    word = ids.view(np.uint64) * 0x87C37B91114253D5
    initial_state = SEED ^ ids.itemsize
    word = (
        (word << 31 | word >> 33) * 0x4CF5AD432745937F ^ initial_state
    ) + initial_state
    mixed_h2 = _fmix64(word + initial_state)
    h1 = _fmix64(word) + mixed_h2
    h2 = h1 + mixed_h2
    for shift in (1, 2, 4, 8, 16, 32):
        h2 |= h2 >> shift
    ranks = np.minimum(np.bitwise_count(~h2) + 1, 2**RANK_BITS - 1)
    return (h1 << RANK_BITS | ranks).astype(np.uint32)


def max_sparse_coupons(precision: int) -> int:
    """Return the maximum number of coupons a sketch can hold in sparse mode."""
    return 7 if precision < 8 else 3 * 2**precision // 32


def estimate_from_coupon_counts(counts: np.ndarray) -> np.ndarray:
    """Estimate cardinality from coupon counts. Two ids with the same address collide on rank with probability 1/3."""
    return np.rint(counts + counts * (counts - 1.0) / (6 * 2**ADDRESS_BITS)).astype(
        np.int64
    )


def harmonic_sums(registers: np.ndarray) -> np.ndarray:
    """Return the sum of ``2**-rank`` for each row of registers."""
    return (0.5 ** np.arange(2**RANK_BITS)).take(registers).sum(axis=1)


def build_preambles(
    harmonic: np.ndarray, nonzero_counts: np.ndarray, precision: int
) -> pa.Array:
    """Build serialized sketch preambles from harmonic sums and nonzero register counts."""
    rows = np.zeros(len(nonzero_counts), PREAMBLE_DTYPE)
    # Header: 10-word preamble, serialization version 1, HLL family, out-of-order flag, one byte per register (HLL_8).
    rows["kind"] = 10, 1, 7, precision, 0, 16, 0, 10
    rows["harmonic"], rows["empty"] = harmonic, 2**precision - nonzero_counts
    return pa.Array.from_buffers(
        pa.binary(PREAMBLE_DTYPE.itemsize),
        len(rows),
        [None, pa.py_buffer(rows.tobytes())],
    )


def estimate_from_preamble(preamble_col: str, precision: int) -> Column:
    """Return Spark's cardinality estimate for a column of preambles produced by :func:`build_preambles`."""
    return F.hll_sketch_estimate(
        F.rpad(preamble_col, PREAMBLE_DTYPE.itemsize + 2**precision, F.lit(b"\0"))
    )
