"""SQL literals for embedding values computed in one iteration into the next iteration's query plan."""

from __future__ import annotations

from collections.abc import Iterable


def double_literal(number: float) -> str:
    """Format a double as a SQL expression without loss of precision."""
    return f"double('{float(number)!r}')"


def double_array(numbers: Iterable[float]) -> str:
    """Format doubles as a SQL array expression without loss of precision."""
    return f"array({', '.join(map(double_literal, numbers))})"


def loop_constant(number: float, column: str) -> str:
    """Return a SQL expression for a double that changes between iterations. ``column`` is any non-null integer column.

    Spark inlines plain literals into generated code, which would force recompilation and JIT warm-up on every
    iteration. An array is passed by reference instead, and the index (always 0) prevents constant folding.
    """
    return f"array({double_literal(number)})[int({column} & 0)]"
