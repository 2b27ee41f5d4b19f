"""The two governed views that analysts build on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from fieldmetrics.functions.arithmetic import rounded_percent
from fieldmetrics.functions.dates import quarter_label
from fieldmetrics.functions.measures import performance_flag
from fieldmetrics.sources.schemas import FACT_INPUTS, FACT_YIELD
from fieldmetrics.sources.warehouse import Warehouse, with_derived_columns

FARM_QUARTER_KEYS = ("quarter_start", "farm_name", "crop_name")
INPUT_LABELS = ("input_name", "input_category", "unit")


def with_quarter(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``quarter_str`` columns derived from ``quarter_start``."""
    return df.withColumns(
        {"year": year("quarter_start"), "quarter_str": quarter_label("quarter_start")}
    )


def monthly_yield(warehouse: Warehouse) -> DataFrame:
    """Return monthly reports with dimension attributes, ratios and status, including unverified reports and inactive farms.

    The status uses attainment at two decimal places, so 94.96 is displayed as 95.0 but still flagged as at risk.
    """
    reports = warehouse.resolve_each(
        with_derived_columns(warehouse.reports(), FACT_YIELD), "yield_id"
    )
    return with_quarter(reports).select(
        "yield_id",
        col("day").alias("report_month"),
        "year",
        "quarter_str",
        "farm_code",
        "farm_name",
        "state",
        "crop_name",
        "crop_type",
        "area_planted_ha",
        "area_harvested_ha",
        "yield_mt",
        "target_yield_mt",
        "yield_per_ha",
        F.round("attainment_pct", 1).alias("attainment_pct"),
        "rainfall_mm",
        "is_verified",
        performance_flag(col("attainment_pct")).alias("performance_flag"),
        "data_source",
    )


def input_totals(warehouse: Warehouse, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``total_planned``, ``total_actual`` and ``total_cost_ngn`` per group. Each sum ignores nulls independently."""
    bookings = warehouse.bookings()
    return warehouse.totals(
        (
            with_derived_columns(bookings, FACT_INPUTS)
            if "unit_cost_ngn" in bookings.columns
            else bookings
        ),
        group_cols,
        total_planned=F.sum("planned_qty"),
        total_actual=F.sum("actual_qty"),
        total_cost_ngn=F.sum("total_cost_ngn"),
    )


def input_utilisation(warehouse: Warehouse) -> DataFrame:
    """Return planned usage, actual usage and cost for each input by quarter, farm and crop."""
    return with_quarter(
        input_totals(warehouse, [*FARM_QUARTER_KEYS, *INPUT_LABELS])
    ).select(
        "year",
        "quarter_str",
        "farm_name",
        "crop_name",
        *INPUT_LABELS,
        "total_planned",
        "total_actual",
        rounded_percent("total_actual", "total_planned").alias("utilisation_pct"),
        "total_cost_ngn",
    )


VIEWS = {"vw_monthly_yield": monthly_yield, "vw_input_utilisation": input_utilisation}


def register_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Register one of :data:`VIEWS` as a temporary view and return its DataFrame."""
    view = VIEWS[name](warehouse)
    view.createOrReplaceTempView(name)
    return view
