"""Queries for the dashboard's cards, charts and tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics.operators.frames import decimals_to_doubles
from fieldmetrics.queries import AS_OF, QUARTER
from fieldmetrics.reports import cards, charts, inputs
from fieldmetrics.sources.warehouse import Warehouse


def yield_card(spark: SparkSession, source: str) -> DataFrame:
    """Return yield vs. target and the previous quarter for each farm and crop filter."""
    return decimals_to_doubles(cards.yield_card(Warehouse.from_folder(spark, source)))


def revenue_card(spark: SparkSession, source: str) -> DataFrame:
    """Return quarterly revenue in millions, the change in revenue and the active farm count."""
    return decimals_to_doubles(cards.revenue_card(Warehouse.from_folder(spark, source)))


def utilisation_card(spark: SparkSession, source: str) -> DataFrame:
    """Return cost-weighted input utilisation vs. plan per quarter."""
    return decimals_to_doubles(
        cards.utilisation_card(Warehouse.from_folder(spark, source))
    )


def completeness_card(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of expected monthly reports received per quarter."""
    return cards.completeness_card(Warehouse.from_folder(spark, source))


def dashboard_slice(
    spark: SparkSession,
    source: str,
    quarter: str = QUARTER,
    crop: str = "Maize",
    farm: str | None = None,
) -> DataFrame:
    """Return the headline cards filtered by crop, by farm and by both. ``farm`` defaults to the first by farm code."""
    warehouse = Warehouse.from_folder(spark, source)
    return cards.headline_cards(
        warehouse, quarter, cards.build_filter_slices(warehouse, crop, farm)
    )


def actual_forecast_target(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly actual, forecast and target yield for the current and next quarter."""
    return decimals_to_doubles(
        charts.actual_forecast_target(Warehouse.from_folder(spark, source), as_of)
    )


def crop_forecast(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Forecast next quarter's monthly yield per crop, with a 95% interval."""
    return decimals_to_doubles(
        charts.crop_forecast(Warehouse.from_folder(spark, source), as_of)
    )


def crop_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each crop's share of total yield per quarter."""
    return decimals_to_doubles(charts.crop_mix(Warehouse.from_folder(spark, source)))


def farm_scorecard(
    spark: SparkSession, source: str, quarter: str = QUARTER
) -> DataFrame:
    """Return the farm scorecard: yield, attainment, status and variance from forecast."""
    return decimals_to_doubles(
        charts.farm_scorecard(Warehouse.from_folder(spark, source), quarter)
    )


def input_plan_status(spark: SparkSession, source: str) -> DataFrame:
    """Return input utilisation vs. plan per category and quarter, classified into four bands."""
    return decimals_to_doubles(inputs.plan_status(Warehouse.from_folder(spark, source)))


def input_shortfalls(spark: SparkSession, source: str) -> DataFrame:
    """Return underused inputs for farms and crops that are off track."""
    return decimals_to_doubles(inputs.shortfalls(Warehouse.from_folder(spark, source)))


def underperformance_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Return the main input shortfall for each missed target, with summary text for the insight box."""
    return decimals_to_doubles(
        inputs.underperformance_drivers(Warehouse.from_folder(spark, source))
    )
