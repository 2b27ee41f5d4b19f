"""Views and reports on the harvest warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics.operators.frames import decimals_to_doubles
from fieldmetrics.queries import DEFAULT_RUN_TIME
from fieldmetrics.reports import inputs, performance, seasons, trends, views
from fieldmetrics.sources.warehouse import Warehouse


def monthly_yield_view(spark: SparkSession, source: str) -> DataFrame:
    """Register and return ``vw_monthly_yield``: monthly reports with labels, ratios and status."""
    return decimals_to_doubles(
        views.register_view(Warehouse.from_folder(spark, source), "vw_monthly_yield")
    )


def input_utilisation_view(spark: SparkSession, source: str) -> DataFrame:
    """Register and return ``vw_input_utilisation``: quarterly input usage and cost."""
    return decimals_to_doubles(
        views.register_view(
            Warehouse.from_folder(spark, source), "vw_input_utilisation"
        )
    )


def quarterly_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return the KPI scorecard per quarter, farm and crop."""
    return decimals_to_doubles(
        performance.quarterly_scorecard(Warehouse.from_folder(spark, source))
    )


def farm_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank farms and crops by attainment in each quarter."""
    return decimals_to_doubles(
        performance.farm_ranking(Warehouse.from_folder(spark, source))
    )


def leaders_and_laggards(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five and bottom five farms per crop and quarter."""
    return decimals_to_doubles(
        performance.leaders_and_laggards(Warehouse.from_folder(spark, source))
    )


def regional_yield_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return yearly yield and attainment by state and region, with subtotals."""
    return decimals_to_doubles(
        performance.regional_rollup(Warehouse.from_folder(spark, source))
    )


def benchmark_yield_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compare each farm's yield per hectare with the crop benchmark."""
    return decimals_to_doubles(
        performance.benchmark_gap(Warehouse.from_folder(spark, source))
    )


def season_adjusted_attainment(spark: SparkSession, source: str) -> DataFrame:
    """Return each farm's seasonally adjusted attainment."""
    return decimals_to_doubles(
        performance.season_adjusted_attainment(Warehouse.from_folder(spark, source))
    )


def yield_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return the report-to-report change, rolling mean and year-to-date total per farm."""
    return decimals_to_doubles(trends.yield_trend(Warehouse.from_folder(spark, source)))


def calendar_yield_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return gap-aware monthly series with month-on-month and year-on-year changes."""
    return decimals_to_doubles(
        trends.calendar_trend(Warehouse.from_folder(spark, source))
    )


def farm_yoy_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return year-on-year growth per farm and crop, alongside the crop's overall growth."""
    return decimals_to_doubles(trends.farm_growth(Warehouse.from_folder(spark, source)))


def underperformance_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find streaks of three or more months below target."""
    return decimals_to_doubles(
        trends.underperformance_streaks(Warehouse.from_folder(spark, source))
    )


def seasonal_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean and standard deviation of monthly yield per crop and calendar month."""
    return decimals_to_doubles(
        seasons.seasonal_profile(Warehouse.from_folder(spark, source))
    )


def crop_yoy_growth(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each crop's year-on-year yield growth, as applied by the seasonal forecast."""
    return decimals_to_doubles(
        seasons.crop_growth(Warehouse.from_folder(spark, source), clock)
    )


def seasonal_forecast(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return a baseline forecast per crop and calendar month, with a 95% interval."""
    return decimals_to_doubles(
        seasons.seasonal_forecast(Warehouse.from_folder(spark, source), clock)
    )


def seasonal_yield_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find reports whose yield per hectare is outside the 95% interval for their crop and season."""
    return decimals_to_doubles(
        seasons.yield_outliers(Warehouse.from_folder(spark, source))
    )


def approx_yield_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate lower, median and upper quantiles of yield per hectare by crop and year."""
    return decimals_to_doubles(
        seasons.yield_quantiles(Warehouse.from_folder(spark, source))
    )


def input_yield_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate input quantities with monthly yield per crop, state and quarter."""
    return decimals_to_doubles(
        inputs.input_yield_correlation(Warehouse.from_folder(spark, source))
    )


def cost_per_tonne(spark: SparkSession, source: str) -> DataFrame:
    """Return input cost per tonne harvested by farm, crop and quarter."""
    return decimals_to_doubles(
        inputs.cost_per_tonne(Warehouse.from_folder(spark, source))
    )
