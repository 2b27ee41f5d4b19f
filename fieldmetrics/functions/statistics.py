"""Moments, correlation and significance tests.

Moments can be merged across partitions, so groups of any size are partially aggregated before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cosh,
    exp,
    expr,
    least,
    lit,
    log1p,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
)

# A p-value below this is significant.
SIGNIFICANCE = 0.05

# A small multiple of double-precision machine epsilon.
ROUNDING_ERROR = 1e-15

# Quadrature grid for the p-value integral: node count on each side of zero, and step size.
NODES, NODE_GAP = 180, 1 / 6


def is_non_constant_sql(column: str) -> str:
    """Build a SQL aggregate that checks whether a column has at least two distinct values.

    Merging partial means introduces floating-point error, so a constant column's variance may not be exactly zero.
    """
    return f"min(`{column}`) < max(`{column}`)"


def stable_mean_sql(column: str) -> str:
    """Build a SQL aggregate for the mean that returns the exact value when the column is constant."""
    return f"if({is_non_constant_sql(column)}, avg(`{column}`), min(`{column}`))"


def co_moment_sql(x: str, y: str) -> str:
    """Build a SQL aggregate for the sum of ``(x - mean x)(y - mean y)``; exactly 0 if either column is constant."""
    x, y = sorted((x, y))
    return f"if({is_non_constant_sql(x)} AND {is_non_constant_sql(y)}, covar_pop(`{x}`, `{y}`) * count(`{x}`), 0)"


def pair_moments(x: str, y: str) -> list[Column]:
    """Return aggregates for ``n``, means, the range of x, ``sxx``, ``syy`` and ``sxy``. Expects non-null x and y."""
    aggregates = {
        "n": "count(*)",
        "mean_x": stable_mean_sql(x),
        "mean_y": stable_mean_sql(y),
        "min_x": f"min(`{x}`)",
        "max_x": f"max(`{x}`)",
        "sxx": co_moment_sql(x, x),
        "syy": co_moment_sql(y, y),
        "sxy": co_moment_sql(x, y),
    }
    return [
        expr(f"{expression} AS {alias}") for alias, expression in aggregates.items()
    ]


def moment_error_sql(n: str, mean: str, sum_squares: str) -> str:
    """Build SQL for the relative error of a centred sum of squares, which grows with ``|mean| / stddev``."""
    return f"{ROUNDING_ERROR}D * (1 + least(nvl(abs({mean}) * sqrt(try_divide({n}, {sum_squares})), 0), 1e6))"


def correlation(
    sxx: str, syy: str, sxy: str, tolerance: Column | float = ROUNDING_ERROR
) -> Column:
    """Compute Pearson's r from centred sums; null for a constant column, where Spark's ``corr`` fails in ANSI mode.

    Results within ``tolerance`` of a perfect correlation are snapped to exactly 1 or -1 to absorb error in the sums.
    """
    r = try_divide(sxy, sqrt(sxx) * sqrt(syy))
    return when(F.abs(r) > 1 - tolerance, signum(sxy)).otherwise(r)


def centred_sum(n: Column, sum_x: Column, sum_y: Column, sum_xy: Column) -> Column:
    """Compute the sum of ``(x - mean x)(y - mean y)`` as a double, from exact sums of decimals with up to 3 places.

    The data is first shifted, in exact arithmetic, by each mean rounded to 3 places. This avoids both the textbook
    formula's catastrophic cancellation and overflow from multiplying two sums. A constant column gives exactly 0.
    """
    rounded_mean_x = try_divide(sum_x, n).cast("decimal(14,3)")
    rounded_mean_y = try_divide(sum_y, n).cast("decimal(14,3)")
    residual_x = sum_x - n * rounded_mean_x
    residual_y = sum_y - n * rounded_mean_y
    shifted_sum_xy = sum_xy - rounded_mean_x * sum_y - rounded_mean_y * residual_x
    return shifted_sum_xy.cast("double") - try_divide(
        residual_x.cast("double") * residual_y, n
    )


def sample_deviation(n: Column, sum_x: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from exact sums (see :func:`centred_sum`); null if ``n < 2``."""
    return sqrt(try_divide(centred_sum(n, sum_x, sum_x, sum_squares), n - 1))


def correlation_p_value(r: Column, n: Column) -> Column:
    """Compute the two-sided p-value of a correlation under Student's t-distribution; null if ``n < 3``.

    It is the mean of ``(1 + q (1 + e^2u)) ^ -((n - 2) / 2)``, with ``q = r^2 / (1 - r^2)``, over all u weighted by
    ``1 / cosh u``. The integrand is smooth, so the trapezoidal rule is accurate to twelve decimal places for any n.
    """

    def add_node(acc: Column, node: Column) -> Column:
        u = node * NODE_GAP
        return acc + exp(
            (1 - n / 2) * log1p(r * r / (1 - r * r) * (1 + exp(2 * u)))
        ) / cosh(u)

    total_weight = math.fsum(
        1 / math.cosh(node * NODE_GAP) for node in range(-NODES, NODES + 1)
    )
    integral = aggregate(sequence(lit(-NODES), lit(NODES)), lit(0.0), add_node)
    return (
        when(r.isNull() | (n < 3), None)
        .when(r * r >= 1, 0.0)
        .otherwise(least(integral / total_weight, lit(1.0)))
    )
