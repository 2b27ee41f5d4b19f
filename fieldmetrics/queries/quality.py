"""Data quality and governance checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics.operators.frames import decimals_to_doubles
from fieldmetrics.reports import completeness, integrity
from fieldmetrics.sources.schemas import (
    FACTS,
    FARM_INBOX,
    FARM_PANEL,
    INBOX_BY_TABLE,
    INPUT_INBOX,
    YIELD_INBOX,
)
from fieldmetrics.sources.tables import read_table
from fieldmetrics.sources.warehouse import Warehouse


def completeness_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare expected and submitted monthly reports per active farm and main crop."""
    return decimals_to_doubles(
        completeness.completeness_audit(Warehouse.from_folder(spark, source))
    )


def reporting_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return ranges of consecutive months in which an active farm's expected reports are missing."""
    return completeness.reporting_gaps(Warehouse.from_folder(spark, source))


def reporting_lag_by_source(spark: SparkSession, source: str) -> DataFrame:
    """Return reporting lag and verification metrics per submission channel."""
    return completeness.reporting_lag(Warehouse.from_folder(spark, source))


def approx_reporting_farms(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate distinct count of reporting farms per crop by month, quarter and year."""
    return completeness.reporting_farms(Warehouse.from_folder(spark, source))


def reporting_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return the date dimension with daily report counts."""
    return completeness.reporting_calendar(Warehouse.from_folder(spark, source))


def inbox_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of each constraint in the pending farm, harvest and input submissions."""
    inboxes = {
        name: read_table(spark, source, INBOX_BY_TABLE[name])
        for name in ("dim_farm", "fact_yield", "fact_inputs")
    }
    return integrity.rule_violations(Warehouse.from_folder(spark, source), inboxes)


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Find orphaned date, farm, crop and input foreign keys in the fact tables and pending submissions."""
    tables = {
        table.name: read_table(spark, source, table)
        for table in (*FACTS, YIELD_INBOX, INPUT_INBOX)
    }
    return integrity.orphan_references(Warehouse.from_folder(spark, source), tables)


def unique_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate farm codes, names and fact table grain keys."""
    return integrity.unique_key_violations(
        Warehouse.from_folder(spark, source), read_table(spark, source, FARM_INBOX)
    )


def missing_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile missing, zero and negative values in each column of the fact and observation tables."""
    tables = {
        table.name: read_table(spark, source, table) for table in (*FACTS, FARM_PANEL)
    }
    return integrity.missing_value_profile(tables)


def period_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile daily and weekly reports against the corresponding monthly report."""
    return decimals_to_doubles(
        integrity.period_reconciliation(Warehouse.from_folder(spark, source))
    )
