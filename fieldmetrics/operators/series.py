"""Statistics and trend forecasts for many monthly time series at once.

Input DataFrames have the series ``keys``, ``month_start`` and a double ``value``, with one row (point) per month
that has data. Series length is therefore bounded by the number of months, regardless of the source record count.
Gaps are ignored: consecutive points count as one step apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    kurtosis,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    skewness,
    stddev_pop,
    stddev_samp,
    when,
)

from fieldmetrics.functions.dates import month_index
from fieldmetrics.functions.measures import Z_95

WINDOW, HORIZON = 6, 6
MIN_NORMALITY_SAMPLE = 8

# Differences in tonnes below this are floating-point noise.
NOISE_TOLERANCE = 1e-6


def _series_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("month_start")


def summarise(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' length, date range, missing month count, mean, sample standard deviation, min and max."""
    first_month = F.min("month_start")
    last_month = F.max("month_start")
    return df.groupBy(*keys).agg(
        count("*").alias("n"),
        first_month.alias("first_month"),
        last_month.alias("last_month"),
        (month_index(last_month) - month_index(first_month) + 1 - count("*")).alias(
            "gap_months"
        ),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def difference_normality(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the D'Agostino-Pearson test on each series' first differences, returning ``n``, ``k2`` and ``p_value``.

    The formulas follow D'Agostino, Belanger and D'Agostino, The American Statistician 44(4), 1990. ``k2`` and
    ``p_value`` are null if there are fewer than eight differences or they are all equal.
    """
    diffs_df = df.withColumn(
        "step", col("value") - lag("value").over(_series_window(keys))
    )
    is_testable = (count("step") >= MIN_NORMALITY_SAMPLE) & (
        stddev_pop("step") >= NOISE_TOLERANCE
    )
    moments_df = diffs_df.groupBy(*keys).agg(
        count("step").alias("differences"),
        when(is_testable, count("step")).cast("double").alias("n"),
        skewness("step").alias("skew"),
        (kurtosis("step") + 3).alias("kurt"),
    )
    return (
        moments_df.selectExpr(
            "*",
            "skew * sqrt((n+1) * (n+3) / (6 * (n-2))) AS y",
            "sqrt(2 * (3 * (n*n + 27*n - 70) * (n+1) * (n+3) / ((n-2) * (n+5) * (n+7) * (n+9)) - 1)) - 1 AS w2",
            "(kurt - 3 * (n-1) / (n+1)) / sqrt(24 * n * (n-2) * (n-3) / ((n+1) * (n+1) * (n+3) * (n+5))) AS x",
            "6 * (n*n - 5*n + 2) / ((n+7) * (n+9)) * sqrt(6 * (n+3) * (n+5) / (n * (n-2) * (n-3))) AS s",
        )
        .selectExpr("*", "6 + 8 / s * (2 / s + sqrt(1 + 4 / (s*s))) AS a")
        .selectExpr(
            "*",
            "asinh(y * sqrt((w2-1) / 2)) / sqrt(ln(w2) / 2) AS z_skew",
            "(1 - 2 / (9*a) - cbrt(try_divide(1 - 2/a, 1 + x * sqrt(2 / (a-4))))) / sqrt(2 / (9*a)) AS z_kurt",
        )
        .selectExpr(
            *keys, "differences AS n", "z_skew * z_skew + z_kurt * z_kurt AS k2"
        )
        .withColumn("p_value", expr("exp(-k2 / 2)"))
    )


def _with_window_values(
    df: DataFrame, keys: Sequence[str], window_size: int
) -> tuple[DataFrame, list[str]]:
    """Add each point's trailing ``window_size`` values as columns, oldest first, and flag each series' last point."""
    if window_size < 2:
        raise ValueError("A line needs a window of at least two points.")
    window = _series_window(keys)
    lag_columns = {
        f"_y{x}": lag("value", window_size - 1 - x).over(window)
        for x in range(window_size)
    }
    position_columns = {
        "point_no": row_number().over(window),
        "is_last": lead("month_start").over(window).isNull(),
    }
    return df.withColumns(lag_columns | position_columns), list(lag_columns)


def _linear_fit_exprs(columns: Sequence[str]) -> tuple[str, str]:
    """Build SQL for the midpoint value and slope of the least-squares line through equally spaced columns."""
    offsets = _centred_offsets(columns)
    numerator = " + ".join(f"{offset}D * {name}" for name, offset in offsets.items())
    return (
        f"({' + '.join(columns)}) / {len(columns)}",
        f"({numerator}) / {sum(x * x for x in offsets.values())}D",
    )


def _centred_offsets(columns: Sequence[str]) -> dict[str, float]:
    return {name: x - (len(columns) - 1) / 2 for x, name in enumerate(columns)}


def with_trend(
    df: DataFrame, keys: Sequence[str], window_size: int = WINDOW
) -> DataFrame:
    """Fit a linear trend over each trailing window of ``window_size`` points; the fit is null for incomplete windows.

    Adds ``fitted`` (the trend value at that point), ``slope``, ``spread`` (the population standard deviation of the
    residuals), ``point_no`` and ``is_last``.
    """
    df, columns = _with_window_values(df, keys, window_size)
    level, slope = _linear_fit_exprs(columns)
    rss = " + ".join(
        f"pow({name} - _level - {offset}D * slope, 2)"
        for name, offset in _centred_offsets(columns).items()
    )
    return (
        df.selectExpr("*", f"{level} AS _level", f"{slope} AS slope")
        .selectExpr(
            "*",
            f"_level + {(window_size - 1) / 2}D * slope AS fitted",
            f"sqrt(({rss}) / {window_size}) AS spread",
        )
        .drop("_level", *columns)
    )


def history_and_forecast(
    df: DataFrame,
    keys: Sequence[str],
    window_size: int = WINDOW,
    horizon: int = HORIZON,
    z: float = Z_95,
) -> DataFrame:
    """Return the historical points as ``step`` 0 plus the rows of :func:`trend_forecast`, numbered by ``point_no``."""
    trend_df = with_trend(df, keys, window_size)
    last_step = when(col("is_last") & isnotnull("slope"), horizon).otherwise(0)
    forecast_df = _extrapolate_trend(
        trend_df.withColumn("step", explode(sequence(lit(0), last_step))), z
    )
    return forecast_df.select(
        *keys,
        "step",
        "month_start",
        expr("point_no + step AS point_no"),
        coalesce("forecast", "value").alias("value"),
        "ci_lower",
        "ci_upper",
    )


def trend_forecast(
    df: DataFrame,
    keys: Sequence[str],
    window_size: int = WINDOW,
    horizon: int = HORIZON,
    z: float = Z_95,
) -> DataFrame:
    """Extrapolate each series' latest trend, with an interval of ``z`` residual standard deviations on either side.

    The interval width is constant across steps, and values are not clamped at zero. Series shorter than
    ``window_size`` produce no rows.
    """
    latest_df = with_trend(df, keys, window_size).filter(
        "is_last AND slope IS NOT NULL"
    )
    forecast_df = _extrapolate_trend(
        latest_df.withColumn("step", explode(sequence(lit(1), lit(horizon), lit(1)))), z
    )
    return forecast_df.select(
        *keys, "step", "month_start", "forecast", "ci_lower", "ci_upper"
    )


def _extrapolate_trend(trend_df: DataFrame, z: float) -> DataFrame:
    forecast = expr("if(step > 0, fitted + slope * step, NULL)")
    margin = col("spread") * z
    return trend_df.withColumns(
        {
            "month_start": add_months("month_start", "step"),
            "forecast": forecast,
            "ci_lower": forecast - margin,
            "ci_upper": forecast + margin,
        }
    )


def rolling_forecast(
    df: DataFrame,
    keys: Sequence[str],
    window_size: int = WINDOW,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast recursively, one month at a time, sliding the window over each forecast before refitting the trend."""
    df, columns = _with_window_values(df, keys, window_size)
    latest_df = df.filter(f"is_last AND {columns[0]} IS NOT NULL")
    for step in range(1, horizon + 1):
        level, slope = _linear_fit_exprs(columns[-window_size:])
        latest_df = latest_df.selectExpr(
            "*", f"{level} + {(window_size + 1) / 2}D * {slope} AS _ahead{step}"
        )
        columns.append(f"_ahead{step}")
    steps_df = latest_df.select(
        *keys,
        "month_start",
        posexplode(array(*columns[window_size:])).alias("index", "forecast"),
    )
    return steps_df.selectExpr(
        *keys,
        "index + 1 AS step",
        "add_months(month_start, index + 1) AS month_start",
        "forecast",
    )


def backtest_errors(
    df: DataFrame,
    keys: Sequence[str],
    window_size: int = WINDOW,
    horizon: int = HORIZON,
    z: float = Z_95,
) -> DataFrame:
    """Backtest the trend forecast from every past point, returning ``error`` and interval coverage per ``horizon``."""
    future_values = array(
        *(
            lead("value", step).over(_series_window(keys))
            for step in range(1, horizon + 1)
        )
    )
    return (
        with_trend(df.withColumn("later", future_values), keys, window_size)
        .filter("slope IS NOT NULL")
        .select("*", posexplode("later").alias("index", "actual"))
        .filter("actual IS NOT NULL")
        .selectExpr(
            *keys,
            "spread",
            "index + 1 AS horizon",
            "fitted + slope * (index + 1) - actual AS error",
        )
        .select(
            *keys,
            "horizon",
            "error",
            (F.abs("error") <= col("spread") * z + NOISE_TOLERANCE).alias("covered"),
        )
    )
