"""Huber linear regression, fitted for all groups at once.

Each iteration evaluates two candidate lines per unconverged group and continues from the one with the lower loss. The
``safe`` candidate is an iteratively reweighted least squares (IRLS) step, which never increases the loss but may
converge slowly. The ``bold`` candidate is a Newton step, which is exact once outliers and inliers are correctly
classified but may overshoot. Its ``damping`` towards the IRLS step increases when it has the higher loss and decreases
otherwise. Each line is parameterised by its ``slope`` and ``level``, the fitted value at the mean of x.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct

from fieldmetrics.functions.statistics import ROUNDING_ERROR
from fieldmetrics.operators.frames import union_all
from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.operators.lines import linear_fit
from fieldmetrics.session import materialise, measure_size_bytes

# The threshold, in residual standard deviations, that gives 95% efficiency for normally distributed errors.
HUBER_K = 1.345
MAX_PASSES = 200
LEAST_DAMPING = 1e-9
FIRST_DAMPING = 0.01
MOST_DAMPING = 0.5

# A group has converged when an undamped step would move the line by less than this fraction of the threshold.
TOLERANCE = 1e-6


def huber_fit(
    df: DataFrame, x: str, y: str, keys: Sequence[str], min_rows: int = 3
) -> DataFrame:
    """Fit a Huber regression per group, returning ``n``, ``ols_slope``, ``threshold``, ``slope`` and ``intercept``.

    Skips groups with constant x or fewer than ``min_rows`` rows. The threshold is set once, from the OLS residuals.
    """
    points = df.select(*keys, col(x).alias("x"), col(y).alias("y")).dropna().persist()
    try:
        ols_fits = linear_fit(points, "x", "y", keys).filter(
            f"n >= {min_rows} AND slope IS NOT NULL"
        )
        state = ols_fits.selectExpr(
            *keys,
            "n",
            "mean_x",
            "max_x - min_x AS x_range",
            "slope AS ols_slope",
            f"{HUBER_K}D * sqrt(residual_ss / n) AS threshold",
            "struct(mean_y AS level, slope) AS bold",
            "struct(mean_y AS level, slope) AS safe",
            f"{FIRST_DAMPING}D AS damping",
            "residual_ss = 0 AS settled",
        )
        converged = _iterate_until_converged(points, state, list(keys))
    finally:
        points.unpersist()
    coef_exprs = (
        "bold.slope AS slope",
        "bold.level - bold.slope * mean_x AS intercept",
    )
    return converged.selectExpr(*keys, "n", "ols_slope", "threshold", *coef_exprs)


def _iterate_until_converged(
    points: DataFrame, state: DataFrame, keys: list[str]
) -> DataFrame:
    """Iterate until every group has converged. The state is checkpointed to keep the query plan from growing."""
    static_columns = state.drop("bold", "safe", "damping", "settled").columns
    candidate_aggs = [
        _evaluate_line(candidate).alias(candidate) for candidate in ("bold", "safe")
    ]
    converged_dfs = []
    for _ in range(MAX_PASSES):
        state = materialise(state)
        converged_dfs.append(state.filter("settled"))
        unconverged = state.filter("NOT settled")
        size_bytes = measure_size_bytes(unconverged)
        if not size_bytes:
            return union_all(converged_dfs)
        joined = join_lookup(
            points, unconverged, keys, ["x", "y"], lookup_bytes=size_bytes
        )
        state = _update_fit_state(
            joined.groupBy(*static_columns, "damping").agg(*candidate_aggs),
            static_columns,
        )
    raise ArithmeticError(
        f"{unconverged.count()} Huber fits did not settle in {MAX_PASSES} passes."
    )


def _evaluate_line(candidate: str) -> Column:
    """Aggregate a line's loss, gradient ``g`` and power sums of x, over inliers (``h``) and IRLS-weighted (``w``)."""
    level = col(f"{candidate}.level")
    slope = col(f"{candidate}.slope")
    threshold = col("threshold")
    x = col("x") - col("mean_x")
    residual = col("y") - level - slope * x
    clipped_residual = greatest(-threshold, least(threshold, residual))
    weights = {
        "h": (F.abs(residual) <= threshold).cast("double"),
        "w": threshold / greatest(F.abs(residual), threshold),
    }
    terms = {
        "loss": clipped_residual * (residual - clipped_residual / 2),
        "g0": clipped_residual,
        "g1": clipped_residual * x,
    }
    for name, weight in weights.items():
        terms |= {
            f"{name}0": weight,
            f"{name}1": weight * x,
            f"{name}2": weight * x * x,
        }
    sums = (F.sum(term).alias(name) for name, term in terms.items())
    return struct(*sums, F.max(level).alias("level"), F.max(slope).alias("slope"))


def _damped_step_sql(damping: str) -> str:
    """Build SQL for the level and slope update from a blend of the ``h`` and ``w`` matrices; null if it is singular."""
    m0, m1, m2 = (
        f"(h{power} + {damping} * (w{power} - h{power}))" for power in range(3)
    )
    determinant = f"({m0} * {m2} - {m1} * {m1})"
    solution = f"array(({m2} * g0 - {m1} * g1) / {determinant}, ({m0} * g1 - {m1} * g0) / {determinant})"
    return f"if({determinant} > 1e-14 * {m0} * {m2}, {solution}, NULL)"


def _update_fit_state(
    candidates: DataFrame, static_columns: Sequence[str]
) -> DataFrame:
    """Compute the next iteration's state from each group's lower-loss candidate."""
    accept_newton = "bold.loss <= safe.loss"
    damping = f"if({accept_newton}, greatest(damping / 4, {LEAST_DAMPING}D), least(damping * 10, {MOST_DAMPING}D))"
    step_converged = (
        f"abs(whole[0]) + abs(whole[1]) * x_range <= {TOLERANCE}D * threshold"
    )
    gradient_converged = f"(abs(g0) + abs(g1) / x_range) / n <= {10 * ROUNDING_ERROR}D * (threshold + abs(level))"
    return (
        candidates.selectExpr(
            *static_columns,
            f"{damping} AS damping",
            f"if({accept_newton}, bold, safe) AS best",
        )
        .select(*static_columns, "damping", "best.*")
        .selectExpr("*", f"nvl({_damped_step_sql('1')}, array(0D, 0D)) AS near")
        .selectExpr("*", f"nvl({_damped_step_sql('damping')}, near) AS far")
        .selectExpr("*", f"nvl({_damped_step_sql(f'{LEAST_DAMPING}D')}, far) AS whole")
        .selectExpr(
            *static_columns,
            "struct(level + far[0] AS level, slope + far[1] AS slope) AS bold",
            "struct(level + near[0] AS level, slope + near[1] AS slope) AS safe",
            "damping",
            f"{step_converged} OR {gradient_converged} AS settled",
        )
    )
