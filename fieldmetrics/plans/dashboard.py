"""Publish the dashboard tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fieldmetrics.functions.dates import parse_quarter_bounds
from fieldmetrics.operators.frames import union_all
from fieldmetrics.plans.outputs import write_reports
from fieldmetrics.reports import cards, charts, inputs
from fieldmetrics.reports.completeness import AuditScope
from fieldmetrics.reports.rollups import roll_up
from fieldmetrics.sources.schemas import CROP_PRICES, DIMENSIONS
from fieldmetrics.sources.store import Snapshot, Store
from fieldmetrics.sources.warehouse import Slice, Warehouse

# Metric and status columns for each widget, in WIDGET_VALUES order. WIDGET_LABELS lists the shared label columns.
WIDGETS = {
    "actual_forecast_target": ("actual_mt", "forecast_mt", "target_mt", None),
    "crop_mix": ("total_yield_mt", "share_pct", None, None),
    "farm_scorecard": ("total_yield_mt", "attainment_pct", "variance_pct", "status"),
    "input_plan_status": ("total_planned", "total_actual", "utilisation_pct", "band"),
    "input_shortfalls": ("shortfall_qty", "utilisation_pct", "attainment_pct", None),
    "crop_forecast": ("forecast_mt", "ci_lower", "ci_upper", None),
}
WIDGET_LABELS = (
    "farm_name",
    "crop_name",
    "month_start",
    "input_name",
    "input_category",
    "unit",
)
WIDGET_VALUES = ("value_1", "value_2", "value_3", "status")


def publish_dashboard(
    store: Store,
    warehouse: Warehouse,
    quarter: str,
    data_slice: Slice = Slice(),
    scope: AuditScope = AuditScope(),
) -> DataFrame:
    """Overwrite all ten dashboard tables in a single commit and return the published headline cards for ``quarter``.

    Every table is filtered to the crops and farms in ``data_slice``, so use a separate store for each slice. Each fact
    table is scanned once.
    """
    as_of = parse_quarter_bounds(quarter)[1]

    # Resolve the lookup tables up front so that all concurrent report builds read the same files.
    source = warehouse.with_tables(
        **{
            table.name: warehouse.table(table.name)
            for table in (*DIMENSIONS, CROP_PRICES)
        }
    )
    source = roll_up(source.narrowed([data_slice]))
    report_builders = {
        "yield_card": partial(cards.yield_card, source),
        "revenue_card": partial(cards.revenue_card, source),
        "utilisation_card": partial(cards.utilisation_card, source),
        "completeness_card": partial(cards.completeness_card, source, scope),
        "actual_forecast_target": partial(charts.actual_forecast_target, source, as_of),
        "crop_mix": partial(charts.crop_mix, source),
        "farm_scorecard": partial(charts.farm_scorecard, source, quarter),
        "input_plan_status": partial(inputs.plan_status, source),
        "input_shortfalls": partial(inputs.shortfalls, source),
        "crop_forecast": partial(charts.crop_forecast, source, as_of),
    }
    with store.transaction() as txn:
        write_reports(txn, report_builders)

    card_dfs = {card: txn.read(f"{card}_card") for card in cards.CARD_METRICS}
    card_dfs["yield"] = card_dfs["yield"].filter("scope = 'all'")
    labelled_dfs = {
        card: df.withColumn("slice_name", lit("all")) for card, df in card_dfs.items()
    }
    return cards.select_headlines(labelled_dfs, quarter, ["all"]).drop("slice_name")


def build_widget_rows(snapshot: Snapshot, quarter: str) -> DataFrame:
    """Return a published dashboard's chart and table data for ``quarter`` in long format, labelled by ``widget``."""

    def read_widget(widget: str) -> DataFrame:
        df = snapshot.read(widget)
        if "quarter_str" in df.columns:
            df = df.filter(col("quarter_str") == quarter)
        label_cols = (label for label in WIDGET_LABELS if label in df.columns)
        value_cols = (
            col(column).alias(alias)
            for column, alias in zip(WIDGETS[widget], WIDGET_VALUES)
            if column
        )
        return df.select(lit(widget).alias("widget"), *label_cols, *value_cols)

    return union_all(map(read_widget, WIDGETS)).select(
        "widget", *WIDGET_LABELS, *WIDGET_VALUES
    )
