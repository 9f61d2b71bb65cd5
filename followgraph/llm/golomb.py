"""Golomb coding (1966) for sorted, uniformly distributed integers, such as sorted hashes.

Values are delta-encoded, and each gap is divided by a power of two near the median gap (Rice coding). Remainders are
written in binary and quotients in unary, which takes about ``log2(span / count) + 1.5`` bits per value. All remainders
are stored before all quotients, so both encoding and decoding can be vectorized.
"""

from __future__ import annotations

import numpy as np


def _remainder_bits(count: int, span: int) -> int:
    return max(0, (span // max(count, 1)).bit_length() - 1)


def encode(sorted_values: np.ndarray, span: int) -> bytes:
    """Encode ascending integers from 0 to ``span - 1``. Duplicates are allowed."""
    gaps = np.diff(sorted_values, prepend=0)
    width = _remainder_bits(len(sorted_values), span)
    remainders = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8)
    unary_ends = np.cumsum((gaps >> width) + 1)
    quotients = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotients[unary_ends - 1] = 1
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(code: bytes, count: int, span: int) -> np.ndarray:
    """Decode ``count`` integers written by :func:`encode` with the same ``span``."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    width = _remainder_bits(count, span)
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)
