"""Deterministic pseudorandom values derived only from a seed and a row's values.

Unlike ``rand()``, they are unaffected by row order, partitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def seeded_hash(seed: int, *columns: str | Column) -> Column:
    """Return a 64-bit hash of the columns. Different seeds produce independent hashes."""
    return F.xxhash64(F.lit(seed), *columns)


def uniform_draw(seed: int, *columns: str | Column) -> Column:
    """Return a uniform value in [0, 1) that is deterministic for a given seed and column values."""
    return F.shiftrightunsigned(
        seeded_hash(seed, *columns), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)
