"""Reporting completeness and timeliness.

Every active farm is expected to submit a monthly report, dated the 1st, for each main crop. The full farm, crop and
month grid is never materialised: reports are aggregated into bitmasks, where an unset bit marks a missing month.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    last_day,
    lit,
    when,
)

from fieldmetrics.functions.arithmetic import percent, rounded_percent
from fieldmetrics.functions.dates import utc_day
from fieldmetrics.functions.measures import LOOK_BACK_DAYS
from fieldmetrics.sources.layout import join_dimension
from fieldmetrics.sources.warehouse import Warehouse

# HyperLogLog sketches use 2 ** SKETCH_BITS buckets, which gives a standard error of 0.8%.
SKETCH_BITS = 14


@dataclass(frozen=True)
class AuditScope:
    """The years and crops for which monthly reports are expected."""

    first_year: int = 2023
    last_year: int = 2025
    crops: tuple[str, ...] = ("Oil Palm", "Maize", "Cassava")

    @property
    def first_day(self) -> date:
        """The start date of the audit period."""
        return date(self.first_year, 1, 1)

    @property
    def months(self) -> int:
        """The number of monthly reports expected per farm and crop."""
        return 12 * (self.last_year - self.first_year + 1)


def expected_farm_crop_pairs(warehouse: Warehouse, scope: AuditScope) -> DataFrame:
    """Pair every active farm with each variety of the audited crops."""
    farms = warehouse.farms.filter("is_active").withColumn(
        "crop_name", explode(lit(sorted(set(scope.crops))))
    )
    return farms.join(warehouse.crops, "crop_name")


def in_scope_reports(warehouse: Warehouse, scope: AuditScope) -> DataFrame:
    """Return monthly reports for the audited crops that are dated the 1st of an audited month."""
    crops = warehouse.crops.filter(col("crop_name").isin(*scope.crops))
    reports = warehouse.reports(
        first=scope.first_day, last=date(scope.last_year, 12, 1)
    )
    return join_dimension(
        reports.filter("day = month_start"), crops, "crop_id", "left_semi"
    )


def month_bitmask(condition: str = "true") -> Column:
    """Build an aggregate bitmask of the calendar months with a matching report. January is the lowest bit."""
    return F.expr(f"bit_or(if({condition}, shiftleft(1, calendar_month - 1), 0))")


def _report_counts() -> dict[str, Column]:
    negative_count = count_if(col("yield_mt") < 0)
    return {
        "submitted": F.count("*"),
        "verified": count_if("is_verified"),
        "negative": negative_count,
    }


def yearly_coverage(warehouse: Warehouse) -> DataFrame:
    """Aggregate reports dated the 1st into counts and a month bitmask per farm, crop and ``year``.

    The result can be reused for any audit scope.
    """
    counts = (count.alias(name) for name, count in _report_counts().items())
    reports = warehouse.reports().filter("day = month_start")
    return reports.groupBy("farm_id", "crop_id", "year").agg(
        *counts, month_bitmask().alias("seen")
    )


def _coverage(
    warehouse: Warehouse, scope: AuditScope, yearly: DataFrame | None = None
) -> DataFrame:
    """Return report counts and ``seen``, one month bitmask per year, for each expected farm and crop pair.

    Both are null for pairs with no reports.
    """
    years = range(scope.first_year, scope.last_year + 1)
    if yearly is None:
        df, counts = in_scope_reports(warehouse, scope), _report_counts()
        bitmasks = (month_bitmask(f"year = {year}") for year in years)
    else:
        df, counts = yearly.filter(col("year").isin(*years)), {
            name: F.sum(name) for name in _report_counts()
        }
        bitmasks = (F.expr(f"bit_or(if(year = {year}, seen, 0))") for year in years)
    agg_exprs = (
        expr.alias(name) for name, expr in (counts | {"seen": array(*bitmasks)}).items()
    )
    coverage = df.groupBy("farm_id", "crop_id").agg(*agg_exprs)
    return expected_farm_crop_pairs(warehouse, scope).join(
        coverage, ["farm_id", "crop_id"], "left"
    )


def completeness_audit(
    warehouse: Warehouse,
    scope: AuditScope = AuditScope(),
    yearly: DataFrame | None = None,
) -> DataFrame:
    """Count submitted, missing, verified and negative-yield reports per farm and crop, least complete first.

    The expected count is submitted plus missing, so duplicate reports also increase it.
    Pass the :func:`yearly_coverage` of the audited years as ``yearly`` to avoid scanning the fact table.
    """
    reported_months_sql = " + ".join(
        f"bit_count(seen[{year_index}])" for year_index in range(scope.months // 12)
    )
    totals = (
        _coverage(warehouse, scope, yearly)
        .groupBy("farm_name", "crop_name")
        .agg(
            F.expr("sum(nvl(submitted, 0)) AS records_submitted"),
            F.expr(
                f"sum({scope.months} - nvl({reported_months_sql}, 0)) AS missing_records"
            ),
            F.expr("sum(nvl(verified, 0)) AS verified_records"),
            F.expr("sum(nvl(negative, 0)) AS negative_yield_flags"),
        )
    )
    expected = F.expr("records_submitted + missing_records")
    return totals.select(
        "farm_name",
        "crop_name",
        expected.alias("expected_records"),
        "records_submitted",
        "missing_records",
        rounded_percent("records_submitted", expected).alias("completeness_pct"),
        "verified_records",
        "negative_yield_flags",
    ).orderBy("completeness_pct", "farm_name", "crop_name")


def reporting_gaps(warehouse: Warehouse, scope: AuditScope = AuditScope()) -> DataFrame:
    """Find consecutive missing months per farm and crop. A gap is open if it reaches the end of the audit period."""
    is_reported = "getbit(seen[month div 12], month % 12) = 1"
    reported_months_sql = (
        f"filter(sequence(0, {scope.months - 1}), month -> {is_reported})"
    )
    adjacent_pairs_sql = (
        f"arrays_zip(array_prepend(filled, -1), array_append(filled, {scope.months}))"
    )
    return (
        _coverage(warehouse, scope)
        .selectExpr("farm_code", "crop_code", f"{reported_months_sql} AS filled")
        .selectExpr(
            "farm_code", "crop_code", f"inline({adjacent_pairs_sql}) AS (before, after)"
        )
        .filter("after - before > 1")
        .selectExpr(
            "farm_code",
            "crop_code",
            f"add_months(DATE '{scope.first_day}', before + 1) AS gap_start",
            f"add_months(DATE '{scope.first_day}', after - 1) AS gap_end",
            "after - before - 1 AS n_months",
            f"after = {scope.months} AS is_open",
        )
    )


def reporting_lag(
    warehouse: Warehouse, late_after_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Summarise lag and verification rate per data source and period type. Monthly reports are due at month end."""
    reports = warehouse.table("fact_yield").join(warehouse.calendar, "date_id", "left")
    due_date = when(col("period_type") == "MONTHLY", last_day("day")).otherwise(
        col("day")
    )
    return (
        reports.withColumn("lag", datediff(utc_day("created_at"), due_date))
        .groupBy("data_source", "period_type")
        .agg(
            F.count("*").alias("n_reports"),
            percent(count_if("is_verified"), F.count("*")).alias("verified_pct"),
            avg("lag").alias("avg_lag_days"),
            F.max("lag").alias("max_lag_days"),
            count_if(col("lag") > late_after_days).alias("n_late"),
            count_if(col("lag") < 0).alias("n_early"),
        )
    )


def reporting_farms(warehouse: Warehouse) -> DataFrame:
    """Return report counts and approximate distinct farm counts per crop at month, quarter and year grain.

    HyperLogLog sketches are built once per month, then merged for quarters and years.
    """
    reports = warehouse.known_only(
        warehouse.reports(None).join(warehouse.crops, "crop_id").drop("crop_id")
    )
    monthly_sketches = reports.groupBy("crop_name", "month_start").agg(
        F.count("*").alias("n_reports"),
        hll_sketch_agg("farm_id", SKETCH_BITS).alias("farms"),
    )
    return (
        monthly_sketches.withColumn("grain", explode(lit(["month", "quarter", "year"])))
        .groupBy(
            "crop_name", "grain", F.expr("trunc(month_start, grain) AS period_start")
        )
        .agg(
            F.expr("sum(n_reports) AS n_reports"),
            F.expr("hll_sketch_estimate(hll_union_agg(farms)) AS approx_farms"),
        )
    )


def reporting_calendar(warehouse: Warehouse) -> DataFrame:
    """Count daily, weekly and monthly reports for every calendar date, including dates with no reports."""
    counts = {
        f"n_{freq.lower()}": count_if(col("period_type") == freq)
        for freq in ("DAILY", "WEEKLY", "MONTHLY")
    }
    counts_by_date = warehouse.totals(warehouse.reports(None), ["date_id"], **counts)
    return (
        warehouse.table("dim_date")
        .join(counts_by_date, "date_id", "left")
        .fillna(0, list(counts))
    )
