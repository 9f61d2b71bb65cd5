"""Minimum covariance determinant (MCD) estimation for many groups of vectors at once, using only DataFrame expressions.

Starting from the medians, each concentration step (Rousseeuw and Van Driessen, 1999) replaces an estimate with the mean
and covariance of its nearest rows, which lowers the determinant. A step is a single pass over the groups that have not
converged: moments are aggregated into narrow distance buckets, and the nearest buckets are summed, with a fractional
weight for the last one. This avoids sorting a group's rows or collecting them in a single task.

As in regularized MCD (Boudt et al., 2020), each covariance is shrunk towards the group's own robust scales: heavily for
small groups, and otherwise just enough to stay well conditioned. The dimensions can therefore have arbitrary units.
A row may have a ``weight``, meaning that its covariance is ``1 / weight`` times the estimated covariance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.functions.named import named_columns
from followgraph.llm.expressions import let
from followgraph.plans.skew import lookup_join
from followgraph.plans.snapshot import Snapshot, store, replace_snapshot

# Squared distances are bucketed on a log scale, with buckets about 0.4% wide.
BANDS_PER_LOG = 256
# A group has converged when a step lowers its log-determinant by less than this.
TOLERANCE = 0.01
REWEIGHTING_LEVEL = 0.975
MIN_SHRINKAGE = 1e-6
# Interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349
# Values are rounded to this many significant bits before computing quantiles, to bound their cardinality.
QUANTILE_BITS = 11

_FIXED_COLUMNS = ("group", "trust", "shrinkage", "ridge")


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in terms
    )


def chi_squared_quantile(share: float, dof: int) -> float:
    """Invert :func:`chi_squared_cdf` by bisection."""
    low, high = 0.0, 100.0 + 3 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_squared_cdf(mid, dof) < share else (low, mid)
    return high


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or '0D'})"


def _array_sql(size: int, entry_sql: Callable[[int], str]) -> str:
    return f"array({', '.join(map(entry_sql, range(size)))})"


def _lower_triangle_sql(size: int, entry_sql: Callable[[int, int], str]) -> str:
    """Build SQL for the lower triangle of a matrix, including the diagonal, as an array of rows."""
    return _array_sql(size, lambda i: _array_sql(i + 1, partial(entry_sql, i)))


def squared_distance(dim: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``center`` under ``whitening``, times ``weight``."""
    components = (
        _sum_sql(
            f"whitening[{i}][{j}] * (vector[{j}] - center[{j}])" for j in range(i + 1)
        )
        for i in range(dim)
    )
    return F.expr(
        f"weight * {_sum_sql(f'pow({component}, 2)' for component in components)}"
    )


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, treating missing or null entries as 0."""
    return F.aggregate(
        F.array_compact(F.zip_with(left, right, lambda a, b: a * b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _add_whitening_row(rows: Column, covariances: Column) -> Column:
    """Append the row that decorrelates the next dimension from earlier ones and scales it to unit variance."""

    def build_row(projections: Column) -> Column:
        coefficients = F.transform(
            rows,
            lambda _, i: -_dot(
                projections, F.transform(rows, lambda row: F.get(row, i))
            ),
        )
        residual_std = F.sqrt(
            F.element_at(covariances, -1) - _dot(projections, projections)
        )
        return F.transform(
            F.array_append(coefficients, 1.0),
            lambda coefficient: coefficient / residual_std,
        )

    return F.array_append(
        rows, let(F.transform(rows, lambda row: _dot(row, covariances)), build_row)
    )


def whitening_matrix() -> Column:
    """Return the inverse Cholesky factor of the ``covariance`` column."""
    return F.aggregate(
        "covariance", F.array().cast("array<array<double>>"), _add_whitening_row
    )


def _map_entries(
    matrix: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    return F.transform(
        matrix, lambda row, i: F.transform(row, lambda value, j: func(value, i, j))
    )


def blend(wider: Column, own: Column) -> Column:
    """Return ``(center, covariance)`` for a mixture of two estimates, weighting ``own`` by its ``trust``."""
    weight = own["trust"]
    delta = F.zip_with(own["center"], wider["center"], lambda a, b: a - b)

    def blend_entry(value: Column, i: Column, j: Column) -> Column:
        return weight * value + (1 - weight) * (
            wider["covariance"][i][j] + weight * delta[i] * delta[j]
        )

    center = F.zip_with(
        wider["center"], delta, lambda base, offset: base + weight * offset
    )
    return F.struct(
        center.alias("center"),
        _map_entries(own["covariance"], blend_entry).alias("covariance"),
    )


def inflate_covariance(own: Column) -> Column:
    """Return ``(center, covariance)`` for an estimate with no prior, dividing the covariance by ``trust`` squared."""
    covariance = _map_entries(
        own["covariance"], lambda value, i, j: value / own["trust"] ** 2
    )
    return F.struct(own["center"].alias("center"), covariance.alias("covariance"))


def _moment_expressions(dim: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(dim), 2)
    products = {f"m{i}_{j}": f"weight * vector[{i}] * vector[{j}]" for j, i in pairs}
    return {
        "n": "1D",
        "mass": "weight",
        **{f"m{i}": f"weight * vector[{i}]" for i in range(dim)},
        **products,
    }


def _update_estimates(
    moments: DataFrame, estimates: Snapshot, dim: int, share: float
) -> DataFrame:
    """Refit each group from the moments of its nearest ``share`` of rows. ``before`` is the old log-determinant."""
    # Correct for the variance lost by truncating a normal distribution to its central rows.
    consistency_factor = share / chi_squared_cdf(
        chi_squared_quantile(share, dim), dim + 2
    )

    def covariance_sql(i: int, j: int) -> str:
        scatter = f"{consistency_factor}D * (m{i}_{j} - m{i} * m{j} / mass) / n"
        return f"(1 - shrinkage) * {scatter} + {f'ridge[{i}]' if i == j else 0}"

    joined = lookup_join(
        moments, estimates.select(*_FIXED_COLUMNS, "log_determinant AS before"), "group"
    )
    fitted_columns = named_columns(
        center=_array_sql(dim, "m{} / mass".format),
        covariance=_lower_triangle_sql(dim, covariance_sql),
    )
    updated = joined.select(*_FIXED_COLUMNS, "before", *fitted_columns).withColumn(
        "whitening", whitening_matrix()
    )
    log_determinant = (
        "aggregate(whitening, 0D, (total, row) -> total - 2 * ln(element_at(row, -1)))"
    )
    return updated.withColumn("log_determinant", F.expr(log_determinant))


def _initial_estimates(
    vectors: DataFrame, fallback_scales: Sequence[float]
) -> DataFrame:
    """Compute each group's medians, scales, ``trust``, and the ``ridge`` that shrinkage adds to its variances.

    Scale is estimated from the shortest interval covering half of the values, which has a 50% breakdown point.
    """
    dim = len(fallback_scales)

    def octiles_sql(i: int) -> str:
        step = f"coalesce(pow(2, floor(log2(abs(vector[{i}]))) - {QUANTILE_BITS}), 1)"
        return f"percentile(rint(vector[{i}] / {step}) * {step}, {_array_sql(9, '{} / 8'.format)})"

    def variance_sql(i: int) -> str:
        interval_widths = _array_sql(
            5, lambda k: f"octiles[{i}][{k + 4}] - octiles[{i}][{k}]"
        )
        return f"nullif(pow(array_min({interval_widths}) / {NORMAL_IQR}D, 2), 0)"

    def variance_or_fallback_sql(i: int, share: str) -> str:
        return f"coalesce({share} * variances[{i}], {fallback_scales[i] ** 2}D)"

    count_exprs = {
        "trust": f"1 / (1 + pow({2 * dim} / count(1), 3))",
        "shrinkage": f"greatest(1 / (1 + pow(count(1) / {2 * dim}, 2)), {MIN_SHRINKAGE}D)",
    }
    quantiles = vectors.groupBy("group").agg(
        *named_columns(octiles=_array_sql(dim, octiles_sql), **count_exprs)
    )
    initial_columns = named_columns(
        ridge=_array_sql(dim, partial(variance_or_fallback_sql, share="shrinkage")),
        center=_array_sql(dim, "octiles[{}][4]".format),
        whitening=_lower_triangle_sql(
            dim,
            lambda i, j: (
                f"1 / sqrt({variance_or_fallback_sql(i, '1')})" if i == j else "0D"
            ),
        ),
        log_determinant="double('infinity')",
        improving="true",
    )
    return quantiles.withColumn(
        "variances", F.expr(_array_sql(dim, variance_sql))
    ).select("group", *count_exprs, *initial_columns)


def _concentration_step(
    vectors: DataFrame, estimates: Snapshot, dim: int, support: float
) -> DataFrame:
    """Run one concentration step on the unconverged groups, passing converged groups through unchanged."""
    moments = _moment_expressions(dim)
    bucket = F.floor(F.log1p(squared_distance(dim)) * BANDS_PER_LOG).alias("band")
    bucket_moments = (
        lookup_join(vectors, estimates.where("improving"), "group")
        .groupBy("group", bucket)
        .agg(*named_columns(**{name: f"sum({expr})" for name, expr in moments.items()}))
    )
    window = Window.partitionBy("group")
    rows_needed = support * F.sum("n").over(window) - (
        F.sum("n").over(window.orderBy("band")) - F.col("n")
    )
    nearest_buckets = bucket_moments.withColumn(
        "part", F.least(rows_needed / F.col("n"), F.lit(1.0))
    ).where("part > 0")
    group_moments = nearest_buckets.groupBy("group").agg(
        *named_columns(**{name: f"sum(part * {name})" for name in moments})
    )
    is_improving = F.expr("before - log_determinant") > TOLERANCE
    updated = _update_estimates(group_moments, estimates, dim, support).withColumn(
        "improving", is_improving
    )
    return updated.select(estimates.frame.columns).union(
        estimates.frame.where("NOT improving")
    )


def fit_robust_estimates(
    vectors: DataFrame,
    dim: int,
    support: float = 0.75,
    fallback_scales: Sequence[float] | None = None,
) -> Snapshot:
    """Fit ``(group, center, whitening, covariance, trust)`` to ``vectors (group, vector)`` of ``dim`` finite values.

    Each estimate is robust to an outlier fraction of up to ``1 - support``. A final reweighting step refits it on all
    inliers to improve precision.

    ``trust`` increases from 0 to 1 with group size, reaching 0.5 at two rows per dimension. A dimension that is
    constant on half of a group's rows has zero scale and uses its entry in ``fallback_scales`` instead (default 1).
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    if "weight" not in vectors.columns:
        vectors = vectors.withColumn("weight", F.lit(1.0))
    metrics = {"improving": "count_if(improving)"}
    estimates = store(
        _initial_estimates(vectors, fallback_scales or [1.0] * dim), **metrics
    )
    while estimates.metrics["improving"]:
        estimates = replace_snapshot(
            estimates, _concentration_step(vectors, estimates, dim, support), **metrics
        )

    is_inlier = squared_distance(dim) <= chi_squared_quantile(REWEIGHTING_LEVEL, dim)
    moment_sums = named_columns(
        **{name: f"sum({expr})" for name, expr in _moment_expressions(dim).items()}
    )
    inlier_moments = (
        lookup_join(vectors, estimates, "group")
        .where(is_inlier)
        .groupBy("group")
        .agg(*moment_sums)
    )
    reweighted = _update_estimates(inlier_moments, estimates, dim, REWEIGHTING_LEVEL)
    return replace_snapshot(
        estimates,
        reweighted.select("group", "center", "whitening", "covariance", "trust"),
    )
