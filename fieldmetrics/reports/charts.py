"""Datasets for the dashboard's charts and farm table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, least, lit, when

from fieldmetrics.functions.arithmetic import percent, percent_change
from fieldmetrics.functions.dates import (
    parse_quarter_bounds,
    quarter_bounds,
    shift_month,
)
from fieldmetrics.functions.measures import progress_bar_pct, performance_of_totals
from fieldmetrics.operators.series import NOISE_TOLERANCE, trend_forecast, with_trend
from fieldmetrics.reports.views import with_quarter
from fieldmetrics.sources.tables import month_spine
from fieldmetrics.sources.warehouse import Warehouse


def crop_mix(warehouse: Warehouse) -> DataFrame:
    """Return each crop's share of total yield per quarter."""
    quarter_total = F.sum("yield_mt").over(Window.partitionBy("quarter_start"))
    return with_quarter(warehouse.yield_totals(["quarter_start", "crop_name"])).select(
        "quarter_str",
        "crop_name",
        col("yield_mt").alias("total_yield_mt"),
        percent("yield_mt", quarter_total).alias("share_pct"),
    )


def crop_forecast(warehouse: Warehouse, as_of: date, horizon: int = 3) -> DataFrame:
    """Extrapolate each crop's recent monthly trend from its last report up to ``as_of``, with a 95% interval."""
    monthly_totals = warehouse.yield_totals(
        ["crop_name", "month_start"], warehouse.reports(last=as_of)
    )
    points = monthly_totals.withColumn("value", col("yield_mt").cast("double"))
    return trend_forecast(points, ["crop_name"], horizon=horizon).withColumnRenamed(
        "forecast", "forecast_mt"
    )


def actual_forecast_target(
    warehouse: Warehouse, as_of: date, horizon: int = 3
) -> DataFrame:
    """Return monthly actual, forecast and target yield, summed over all crops.

    Covers the start of the quarter through ``horizon`` months after ``as_of``. Up to ``as_of`` the forecast equals
    the actual. Later actuals are excluded even if they are already stored.
    """
    start = quarter_bounds(as_of)[0]
    end_exclusive = shift_month(as_of, horizon + 1)
    monthly_totals = warehouse.totals(
        warehouse.reports(first=start, last=end_exclusive - timedelta(days=1)),
        ["month_start"],
        actual_mt=F.sum(when(col("day") <= as_of, col("yield_mt"))),
        target_mt=F.sum("target_yield_mt"),
    )
    projected = (
        crop_forecast(warehouse, as_of, horizon)
        .groupBy("month_start")
        .agg(F.sum("forecast_mt").alias("ahead"))
    )
    forecast = when(col("month_start") <= as_of, col("actual_mt")).otherwise(
        col("ahead")
    )
    return (
        month_spine(
            monthly_totals.sparkSession, start, as_of.month - start.month + 1 + horizon
        )
        .join(monthly_totals, "month_start", "left")
        .join(projected, "month_start", "left")
        .select("month_start", "actual_mt", forecast.alias("forecast_mt"), "target_mt")
    )


def farm_scorecard(warehouse: Warehouse, quarter: str) -> DataFrame:
    """Return yield, status and variance from the prior months' trend for each farm and crop in ``quarter``."""
    start, end = parse_quarter_bounds(quarter)
    keys = ["farm_name", "crop_name"]

    # Collapse the quarter into the last point of each series, so the fit at the previous point gives its forecast.
    reports = warehouse.reports(last=end).withColumn(
        "month_start", least("month_start", lit(start))
    )
    points = warehouse.yield_totals([*keys, "month_start"], reports).withColumn(
        "value", expr("double(yield_mt)")
    )
    next_three_months = expr("3 * fitted + (1 + 2 + 3) * slope")
    forecast = lag(next_three_months).over(
        Window.partitionBy(*keys).orderBy("month_start")
    )
    current = (
        with_trend(points, keys)
        .withColumn("forecast_mt", forecast)
        .filter(col("month_start") == start)
    )

    attainment = percent("yield_mt", "target_mt")
    return current.select(
        *keys,
        col("yield_mt").alias("total_yield_mt"),
        attainment.alias("attainment_pct"),
        progress_bar_pct(attainment).alias("progress_pct"),
        performance_of_totals("yield_mt", "target_mt").alias("status"),
        "forecast_mt",
        when(
            col("forecast_mt") > NOISE_TOLERANCE, percent_change("value", "forecast_mt")
        ).alias("variance_pct"),
    )
