"""Summary statistics and forecasts of monthly yield per farm and crop, based on :func:`monthly_yield_series`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    trunc,
    when,
)

from fieldmetrics.functions.arithmetic import round_double
from fieldmetrics.functions.dates import month_label
from fieldmetrics.functions.measures import short_farm_name
from fieldmetrics.operators import arima, series
from fieldmetrics.operators.frames import union_all
from fieldmetrics.operators.series import HORIZON, NOISE_TOLERANCE, WINDOW
from fieldmetrics.session import materialise

KEYS = ("farm", "crop")


def monthly_yield_series(panel: DataFrame) -> DataFrame:
    """Aggregate prepared observations into total yield per farm, crop and calendar month."""
    return (
        panel.dropna(subset=[*KEYS, "obs_date", "yield_mt"])
        .groupBy(*KEYS, trunc("obs_date", "month").alias("month_start"))
        .agg(F.sum("yield_mt").alias("value"))
    )


def series_summary(points: DataFrame) -> DataFrame:
    """Return the length, date range, gaps, mean, standard deviation, minimum and maximum of each series."""
    renames = {stat: f"{stat}_yield" for stat in ("mean", "std", "min", "max")}
    return series.summarise(points, KEYS).withColumnsRenamed(renames)


def difference_normality_test(points: DataFrame) -> DataFrame:
    """Test each series' month-to-month differences for normality."""
    return series.difference_normality(points, KEYS)


def trend_forecast(
    points: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each series from its recent trend, with a 95% interval.

    Values are rounded to one decimal place and rows are sorted by farm, crop and step.
    """
    forecast = series.trend_forecast(points, KEYS, window, horizon).withColumnRenamed(
        "forecast", "forecast_mt"
    )
    rounded_cols = (
        round_double(col(name), 1).alias(name)
        for name in ("forecast_mt", "ci_lower", "ci_upper")
    )
    result = forecast.select(
        *KEYS, "step", month_label("month_start").alias("month_label"), *rounded_cols
    )
    return result.orderBy(*KEYS, "step")


def chart_series(
    points: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Return each series' history, trend forecast and interval for charting."""
    is_history = col("step") == 0
    value = col("value")
    return series.history_and_forecast(points, KEYS, window, horizon).select(
        *KEYS,
        short_farm_name("farm").alias("short_label"),
        "month_start",
        "point_no",
        when(is_history, "history").otherwise("forecast").alias("kind"),
        when(is_history, value).otherwise(round_double(value, 1)).alias("yield_mt"),
        *(
            round_double(col(bound), 1).alias(bound)
            for bound in ("ci_lower", "ci_upper")
        ),
    )


def rolling_forecast(
    points: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Forecast recursively with rolling regression, feeding each prediction into the next step's window."""
    return series.rolling_forecast(points, KEYS, window, horizon).withColumnRenamed(
        "forecast", "forecast_mt"
    )


def arima_forecast(points: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Fit an ARIMA model per series and return its forecasts, 95% intervals and selected orders."""
    return arima.arima_forecast(points, KEYS, horizon).withColumnRenamed(
        "forecast", "forecast_mt"
    )


def backtest(
    points: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Backtest the trend forecast over all past months, returning error and interval coverage per crop and horizon."""
    return _summarise_errors(
        series.backtest_errors(points, KEYS, window, horizon), "horizon"
    )


def compare_methods(
    points: DataFrame, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Compare forecast error per crop and method, holding out the last ``horizon`` points of each series.

    ``last_value`` repeats the last training value and is the naive baseline that a useful method must beat.
    """
    series_window = Window.partitionBy(*KEYS)
    recency_rank = row_number().over(series_window.orderBy(desc("month_start")))
    numbered = points.withColumns(
        {"step": horizon + 1 - recency_rank, "length": count("*").over(series_window)}
    )
    eligible = materialise(numbered.filter(col("length") >= window + horizon))
    train = eligible.filter("step <= 0").select(*points.columns)
    holdout = eligible.filter("step > 0")
    steps_sql = f"explode(sequence(1, {horizon})) AS step"
    forecasts_by_method = {
        "last_value": eligible.filter("step = 0").selectExpr(
            *KEYS, steps_sql, "value AS forecast"
        ),
        "trend": series.trend_forecast(train, KEYS, window, horizon),
        "rolling": series.rolling_forecast(train, KEYS, window, horizon),
        "arima": arima.arima_forecast(train, KEYS, horizon),
    }
    forecasts = union_all(
        df.withColumn("method", lit(method))
        for method, df in forecasts_by_method.items()
    )
    errors = forecasts.join(
        holdout.select(*KEYS, "step", "value"), [*KEYS, "step"]
    ).select(
        "crop",
        "method",
        expr("forecast - value AS error"),
        col("value")
        .between(col("ci_lower") - NOISE_TOLERANCE, col("ci_upper") + NOISE_TOLERANCE)
        .alias("covered"),
    )
    return _summarise_errors(errors, "method")


def _summarise_errors(errors: DataFrame, group_col: str) -> DataFrame:
    return errors.groupBy("crop", group_col).agg(
        count("*").alias("n"),
        avg("error").alias("bias"),
        expr("avg(abs(error)) AS mae"),
        expr("sqrt(avg(error * error)) AS rmse"),
        expr("100 * avg(int(covered)) AS coverage_pct"),
    )
