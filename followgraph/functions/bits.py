"""Bitsets of small integers, stored in Spark's signed 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterable

WORD_BITS = 64


def bit_mask(positions: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set. Positions are taken modulo ``WORD_BITS``."""
    unsigned = sum({2 ** (position % WORD_BITS) for position in positions})
    return unsigned - 2**WORD_BITS if unsigned >= 2 ** (WORD_BITS - 1) else unsigned
