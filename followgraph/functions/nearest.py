"""Nearest-centroid lookup as a column expression, avoiding a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from followgraph.functions.constants import double_array


def nearest_index(column: str, centroids: Sequence[float]) -> Column:
    """Return the index of the nearest centroid. ``centroids`` must be sorted ascending; ties go to the lower index.

    Uses binary search: the index advances by decreasing powers of two whenever the value is closer to the candidate
    centroid than to its predecessor. The generated code doesn't depend on the centroids, so iterations reuse it.
    """
    array_sql = double_array(centroids)
    steps = ", ".join(
        str(2**power)
        for power in reversed(range(max(1, (len(centroids) - 1).bit_length())))
    )
    is_closer = f"get({array_sql}, index + step) - {column} < {column} - get({array_sql}, index + step - 1)"
    return F.expr(
        f"aggregate(array({steps}), 0, (index, step) -> if({is_closer}, index + step, index))"
    )
