"""Summaries of prepared observations. Mean ratios are averages of rounded row-level ratios, not ratios of sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    format_number,
    when,
    zeroifnull,
)

from fieldmetrics.functions.arithmetic import (
    rounded_mean_sql,
    ratio,
    rounded_total_sql,
    exact_sum_sql,
    rounded_total,
)
from fieldmetrics.functions.dates import month_label
from fieldmetrics.operators.numbering import number_rows
from fieldmetrics.reports.inputs import FERTILIZER_CODE, LABOUR_CODE, coded_bookings
from fieldmetrics.sources.panel import RECORD_COLUMNS, prepare_panel
from fieldmetrics.sources.warehouse import Warehouse

PROFILED_COLUMNS = (
    *RECORD_COLUMNS,
    "year",
    "month",
    "quarter",
    "attainment_pct",
    "yield_per_ha",
)


def prepared_rows(panel: DataFrame) -> DataFrame:
    """Return every observation with its calendar columns, ratios and rainfall bin."""
    label_cols = ("obs_id", "obs_date", "year", "month", "quarter", "farm", "crop")
    return panel.select(
        *label_cols, "yield_mt", "attainment_pct", "yield_per_ha", "rainfall_bin"
    )


def dataset_profile(panel: DataFrame) -> DataFrame:
    """Return a single-row profile of the dataset.

    Includes the record count, date range, farm count, crops in order of appearance, total yield and null count.
    """
    totals = panel.agg(
        count("*").alias("n_records"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        count_distinct("farm").alias("n_farms"),
        rounded_total("yield_mt").alias("total_yield_mt"),
        count_null_cells(),
    )
    return build_profile_row(totals, panel)


def count_null_cells() -> Column:
    """Build an aggregate expression that counts nulls across all profiled columns."""
    return expr(
        " + ".join(f"count_if({name} IS NULL)" for name in PROFILED_COLUMNS)
    ).alias("missing_cells")


def build_profile_row(totals: DataFrame, observations: DataFrame) -> DataFrame:
    """Build the :func:`dataset_profile` row from single-row ``totals`` and ``observations`` of ``(obs_id, crop)``."""
    first_seen = (
        observations.dropna(subset="crop")
        .groupBy("crop")
        .agg(F.min("obs_id").alias("obs_id"))
    )
    crops = first_seen.selectExpr(
        "array_join(sort_array(collect_list(struct(obs_id, crop))).crop, ', ')"
    )
    return totals.select(
        "n_records",
        month_label(col("first_date")).alias("first_month"),
        month_label(col("last_date")).alias("last_month"),
        "n_farms",
        crops.scalar().alias("crops"),
        "total_yield_mt",
        format_number("total_yield_mt", 0).alias("total_yield_text"),
        "missing_cells",
    )


def quarterly_kpis(panel: DataFrame) -> DataFrame:
    """Return total yield and mean productivity, attainment, fertilizer and rainfall per quarter, farm and crop."""
    keys = ["year", "quarter", "farm", "crop"]
    exact_sums = (
        expr(exact_sum_sql(name)).alias(name)
        for name in ("yield_mt", "yield_per_ha", "attainment_pct")
    )
    means = avg("fertilizer_kg_ha").alias("avg_fertilizer"), avg("rainfall_mm").alias(
        "avg_rainfall"
    )
    aggregated = (
        panel.dropna(subset=["obs_date", "farm", "crop"])
        .groupBy(*keys)
        .agg(*exact_sums, *means)
    )
    return aggregated.selectExpr(
        *keys,
        f"{rounded_total_sql('yield_mt')} AS total_yield",
        f"{rounded_mean_sql('yield_per_ha', 2)} AS avg_yield_ha",
        f"{rounded_mean_sql('attainment_pct', 1)} AS avg_attainment",
        "avg_fertilizer",
        "avg_rainfall",
    )


def annual_crop_summary(panel: DataFrame) -> DataFrame:
    """Return total yield and mean attainment per year and crop."""
    return (
        panel.dropna(subset=["obs_date", "crop"])
        .groupBy("year", "crop")
        .agg(
            zeroifnull(F.sum("yield_mt")).alias("total_yield"),
            avg("attainment_pct").alias("avg_attainment"),
        )
    )


def aggregate_by_date(panel: DataFrame) -> DataFrame:
    """Aggregate total yield and mean ratios and inputs per date, farm and crop, keeping null keys.

    The result gives the same monthly KPIs and series as the full panel, while limiting each farm and crop to one
    row per calendar day.
    """
    mean_cols = (
        "yield_per_ha",
        "attainment_pct",
        "fertilizer_kg_ha",
        "labour_mandays_ha",
        "rainfall_mm",
    )
    agg_exprs = F.sum("yield_mt").alias("yield_mt"), *(
        avg(name).alias(name) for name in mean_cols
    )
    return panel.groupBy("obs_date", "farm", "crop").agg(*agg_exprs)


def monthly_kpis(panel: DataFrame) -> DataFrame:
    """Return total yield and mean ratios and inputs for BI tools, grouped and sorted by date, farm and crop."""
    totals = aggregate_by_date(
        panel.dropna(subset=["obs_date", "farm", "crop"])
    ).withColumnRenamed("obs_date", "date")
    return totals.withColumn("yield_mt", zeroifnull("yield_mt")).orderBy(
        "date", "farm", "crop"
    )


def observations_from_warehouse(warehouse: Warehouse) -> DataFrame:
    """Convert monthly reports to observations, adding each month's fertilizer and labour per planted hectare."""
    grain = ["month_start", "farm_id", "crop_id"]
    report_cols = ["yield_mt", "target_yield_mt", "area_planted_ha", "rainfall_mm"]
    bookings = coded_bookings(warehouse).filter(
        col("input_code").isin(FERTILIZER_CODE, LABOUR_CODE)
    )
    combined_facts = (
        warehouse.reports()
        .select(*grain, *report_cols)
        .unionByName(
            bookings.select(*grain, "fertilizer", "labour"), allowMissingColumns=True
        )
    )
    monthly_totals = warehouse.totals(
        combined_facts,
        ["month_start", "farm_name", "crop_name"],
        n_rainfall=count("rainfall_mm"),
        **{name: F.sum(name) for name in (*report_cols, "fertilizer", "labour")},
    )
    planted_area = when(col("area_planted_ha") > 0, col("area_planted_ha"))
    return monthly_totals.filter("yield_mt IS NOT NULL").select(
        col("month_start").alias("obs_date"),
        col("farm_name").alias("farm"),
        col("crop_name").alias("crop"),
        col("yield_mt").cast("double"),
        ratio("fertilizer", planted_area).alias("fertilizer_kg_ha"),
        ratio("labour", planted_area).alias("labour_mandays_ha"),
        ratio("rainfall_mm", "n_rainfall").alias("rainfall_mm"),
        col("area_planted_ha").cast("double"),
        col("target_yield_mt").cast("double"),
    )


def panel_from_warehouse(warehouse: Warehouse) -> DataFrame:
    """Build an analysis-ready panel from :func:`observations_from_warehouse`, assigning each row an ``obs_id``."""
    numbered, _ = number_rows(
        observations_from_warehouse(warehouse), ["obs_date", "farm", "crop"], "obs_id"
    )
    return prepare_panel(numbered)
