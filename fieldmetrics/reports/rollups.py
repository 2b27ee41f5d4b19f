"""Pre-aggregate both fact tables so that all dashboard tables share a single scan of each."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fieldmetrics.session import materialise_table, run_concurrently
from fieldmetrics.sources.schemas import FACT_INPUTS
from fieldmetrics.sources.warehouse import Warehouse, with_derived_columns

# A booking contributes to cost-weighted input utilisation only if it has both quantities and a unit cost.
_HAS_COST_DATA = (
    "planned_qty IS NOT NULL AND actual_qty IS NOT NULL AND unit_cost_ngn IS NOT NULL"
)
INPUT_COST_EXPRS = {
    "n_costed": f"if({_HAS_COST_DATA}, 1, 0)",
    "n_skipped": f"if({_HAS_COST_DATA}, 0, 1)",
    "planned_cost_ngn": f"if({_HAS_COST_DATA}, planned_qty * unit_cost_ngn, NULL)",
    "actual_cost_ngn": f"if({_HAS_COST_DATA}, actual_qty * unit_cost_ngn, NULL)",
}

DateRange = tuple[date | None, date | None]


def roll_up(
    warehouse: Warehouse,
    report_days: DateRange = (None, None),
    booking_days: DateRange = (None, None),
) -> Warehouse:
    """Return a warehouse with each fact table filtered to its date range and pre-aggregated for the dashboard.

    Monthly reports are aggregated by day, farm and crop, giving about one row per month, with the row count in
    ``n_reports``. Bookings are aggregated by quarter, farm, crop and input, keeping each group's earliest date.
    """
    reports = (
        warehouse.reports("MONTHLY", *report_days)
        .groupBy("date_id", "farm_id", "crop_id", "period_type")
        .agg(
            count("*").alias("n_reports"),
            *(F.sum(name).alias(name) for name in ("yield_mt", "target_yield_mt")),
        )
    )
    measures = {
        name: name for name in ("planned_qty", "actual_qty", "total_cost_ngn")
    } | INPUT_COST_EXPRS
    bookings = (
        with_derived_columns(warehouse.bookings(*booking_days), FACT_INPUTS)
        .groupBy("quarter_start", "farm_id", "crop_id", "input_id")
        .agg(
            F.min("date_id").alias("date_id"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()),
        )
        .drop("quarter_start")
    )
    write_jobs = [
        partial(materialise_table, df, "rollup") for df in (reports, bookings)
    ]
    reports, bookings = run_concurrently(reports.sparkSession, write_jobs)
    return warehouse.with_tables(fact_yield=reports, fact_inputs=bookings)
