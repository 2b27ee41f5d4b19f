"""Single-pass correlation and simple linear regression for any number of groups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, try_divide, zeroifnull

from fieldmetrics.functions.statistics import (
    co_moment_sql,
    correlation,
    correlation_p_value,
    moment_error_sql,
    pair_moments,
    stable_mean_sql,
    is_non_constant_sql,
)
from fieldmetrics.sources.tables import literal_table


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and Pearson's ``r`` for every ordered pair ``col_a``, ``col_b``, using pairwise-complete rows."""
    numeric_df = df.selectExpr(
        *(
            f"nanvl(double(`{name}`), NULL) AS `{name}`"
            for name in dict.fromkeys(columns)
        )
    )
    return correlations_from_sums(
        numeric_df.groupBy(*missing_flags(numeric_df.columns)).agg(*pair_sums(columns)),
        columns,
    )


def missing_flags(columns: Sequence[str]) -> list[Column]:
    """Return one null indicator per column, for grouping rows by their pattern of missing values."""
    return [isnull(f"`{name}`").alias(f"lacks_{i}") for i, name in enumerate(columns)]


def pair_sums(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for ``n`` and the moments of all ``pairs`` of double columns, per :func:`missing_flags` group.

    Each pair's moments are later merged across the groups where both columns are non-null. Only these small aggregates
    are exploded, never the input rows.
    """
    moment_exprs = (
        f"array({stable_mean_sql(x)}, {stable_mean_sql(y)}, {co_moment_sql(x, x)}, {co_moment_sql(y, y)}, {co_moment_sql(x, y)})"
        for x, y in _column_pairs(columns)
    )
    return [count("*").alias("n"), expr(f"array({', '.join(moment_exprs)}) AS pairs")]


def correlations_from_sums(group_sums: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the :func:`correlation_matrix` from groups already aggregated with :func:`pair_sums`."""
    moments = merge_moments(
        _unpack_moments(
            group_sums.selectExpr("n", "posexplode(pairs) AS (pair, cell)")
        ),
        ["pair"],
    )
    pairs = _column_pairs(columns)
    col_a, col_b, pair_indices = zip(
        *((a, b, pairs.index((min(a, b), max(a, b)))) for a in columns for b in columns)
    )
    matrix = literal_table(
        group_sums.sparkSession, col_a=col_a, col_b=col_b, pair=pair_indices
    ).join(moments, "pair", "left")
    return matrix.select(
        "col_a",
        "col_b",
        zeroifnull("n").alias("n"),
        correlation("sxx", "syy", "sxy").alias("r"),
    )


def select_pair_moments(
    group_sums: DataFrame, columns: Sequence[str], x: str, y: str
) -> DataFrame:
    """Extract moments for :func:`merge_moments` from the :func:`pair_sums` groups with non-null ``x`` and ``y``."""
    moment_array = col("pairs")[_column_pairs(columns).index((min(x, y), max(x, y)))]
    return _unpack_moments(
        group_sums.withColumn("cell", moment_array), "xy" if x <= y else "yx"
    )


def merge_moments(
    partial_moments: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge ``n``, ``mean_x``, ``mean_y``, ``sxx``, ``syy`` and ``sxy`` per key, and compute any ``extra_aggs``."""
    window_sql = f"OVER (PARTITION BY {', '.join(keys)})"
    mean_deltas = (
        f"if(min(mean_{a}) {window_sql} < max(mean_{a}) {window_sql},"
        f" mean_{a} - sum(n * mean_{a}) {window_sql} / sum(n) {window_sql}, 0) AS d{a}"
        for a in "xy"
    )
    means = (
        f"if({is_non_constant_sql(mean)}, sum(n * {mean}) / sum(n), min({mean})) AS {mean}"
        for mean in ("mean_x", "mean_y")
    )
    sums = (f"sum(s{a}{b} + n * d{a} * d{b}) AS s{a}{b}" for a, b in ("xx", "yy", "xy"))
    return (
        partial_moments.selectExpr("*", *mean_deltas)
        .groupBy(*keys)
        .agg(*map(expr, ("sum(n) AS n", *means, *sums)), *extra_aggs)
    )


def _column_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return list(combinations_with_replacement(sorted(columns), 2))


def _unpack_moments(df: DataFrame, axis_order: str = "xy") -> DataFrame:
    names = (
        *(f"mean_{axis}" for axis in axis_order),
        *(f"s{axis}{axis}" for axis in axis_order),
        "sxy",
    )
    unpacked = df.withColumns({name: col("cell")[i] for i, name in enumerate(names)})
    return unpacked.drop("cell", "pairs").dropna(subset=["mean_x", "mean_y"])


def linear_fit(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Fit an OLS regression of ``y`` on ``x`` per group; see :func:`with_regression_stats` for the output columns."""
    return with_regression_stats(
        df.dropna(subset=[x, y]).groupBy(*keys).agg(*pair_moments(x, y))
    )


def with_regression_stats(moments: DataFrame) -> DataFrame:
    """Add ``slope``, ``intercept``, ``r``, ``residual_ss``, ``slope_stderr`` and ``p_value`` to pair moments.

    A constant x gives a null slope and intercept. A constant y gives a zero slope and a null ``r``. ``slope_stderr``
    and ``p_value`` require at least three rows.
    """
    rounding_error = expr(moment_error_sql("n", "mean_x", "sxx")) + expr(
        moment_error_sql("n", "mean_y", "syy")
    )
    fits = moments.withColumns(
        {
            "slope": try_divide("sxy", "sxx"),
            "r": correlation("sxx", "syy", "sxy", rounding_error),
        }
    )
    fits = fits.selectExpr(
        "*",
        "mean_y - slope * mean_x AS intercept",
        "syy * (1 - nvl(r * r, 0)) AS residual_ss",
    )
    return fits.withColumns(
        {
            "slope_stderr": expr(
                "if(n > 2, sqrt(try_divide(residual_ss, sxx * (n - 2))), NULL)"
            ),
            "p_value": correlation_p_value(col("r"), col("n")),
        }
    )


def line_points(fits: DataFrame, num_points: int) -> DataFrame:
    """Evaluate each fit at ``num_points`` evenly spaced points in its x range, adding ``point_no``, ``x``, ``y_hat``."""
    return (
        fits.filter("slope IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point_no")
        .selectExpr(
            "*",
            f"if(point_no = {num_points - 1}, max_x, min_x + (max_x - min_x) * point_no / {num_points - 1}) AS x",
        )
        .selectExpr("*", "intercept + slope * x AS y_hat")
    )
