"""The dashboard's four quarterly KPI cards, computed for any number of filter slices in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    grouping_id,
    lit,
    min_by,
    struct,
    when,
)

from fieldmetrics.functions.arithmetic import percent, percent_change
from fieldmetrics.functions.dates import (
    parse_quarter_bounds,
    quarter_bounds,
    shift_month,
)
from fieldmetrics.functions.measures import ALL_CROPS, ALL_FARMS
from fieldmetrics.operators.frames import union_all
from fieldmetrics.operators.windows import lag_by_months
from fieldmetrics.reports.completeness import (
    AuditScope,
    month_bitmask,
    in_scope_reports,
    expected_farm_crop_pairs,
)
from fieldmetrics.reports.rollups import INPUT_COST_EXPRS, roll_up
from fieldmetrics.reports.views import FARM_QUARTER_KEYS, with_quarter
from fieldmetrics.session import broadcast_if_small
from fieldmetrics.sources.tables import literal_table
from fieldmetrics.sources.warehouse import Slice, Warehouse, sum_measure

# Maps each card to its (headline, delta) columns.
CARD_METRICS = {
    "yield": ("total_yield_mt", "change_pct"),
    "revenue": ("revenue_m_ngn", "change_pct"),
    "utilisation": ("utilisation_pct", "gap_pct"),
    "completeness": ("completeness_pct", "vs_baseline"),
}
SLICE_QUARTER_KEYS = ["slice_name", "quarter_start"]
UNFILTERED = (Slice(),)


def build_filter_slices(
    warehouse: Warehouse, crop: str, farm: str | None = None
) -> list[Slice]:
    """Build the ``crop``, ``farm`` and ``farm_crop`` slices. Defaults to the farm with the lowest code."""
    if farm is None:
        farm = warehouse.farms.agg(
            min_by("farm_name", struct("farm_code", "farm_id"))
        ).first()[0]
    return [
        Slice("crop", crop=crop),
        Slice("farm", farm=farm),
        Slice("farm_crop", crop, farm),
    ]


def _slice_tags(slices: Sequence[Slice]) -> dict[str, Column]:
    """Build a ``slice_name`` column that explodes each labelled row into one row per matching slice."""
    names = array(*(when(slice_.matches(), slice_.name) for slice_ in slices))
    return {"slice_name": explode(array_except(names, expr("array(string(NULL))")))}


def _with_qoq_change(
    quarterly_df: DataFrame, keys: Sequence[str], metric: str
) -> DataFrame:
    """Add the metric's value in the prior calendar quarter as ``previous``, and its ``change_pct``."""
    lagged = quarterly_df.withColumn(
        "previous", lag_by_months(metric, keys, "quarter_start", 3)
    )
    return with_quarter(lagged).withColumn(
        "change_pct", percent_change(metric, "previous")
    )


def yield_card(warehouse: Warehouse) -> DataFrame:
    """Return yield, target and quarter-on-quarter change for every combination of farm and crop filters."""
    groupings = [["farm_name", "crop_name"], ["farm_name"], ["crop_name"], []]
    totals = (
        warehouse.yield_totals(FARM_QUARTER_KEYS)
        .groupingSets(
            [["quarter_start", *grouping] for grouping in groupings], *FARM_QUARTER_KEYS
        )
        .agg(
            lit(["farm_crop", "farm", "crop", "all"])[grouping_id()].alias("scope"),
            F.sum("yield_mt").alias("total_yield_mt"),
            F.sum("target_mt").alias("total_target_mt"),
        )
    )
    return _with_qoq_change(
        totals, ["scope", "farm_name", "crop_name"], "total_yield_mt"
    ).select(
        "quarter_str",
        "scope",
        coalesce("farm_name", lit(ALL_FARMS)).alias("farm_name"),
        coalesce("crop_name", lit(ALL_CROPS)).alias("crop_name"),
        "total_yield_mt",
        "total_target_mt",
        percent("total_yield_mt", "total_target_mt").alias("attainment_pct"),
        col("previous").alias("prev_yield_mt"),
        "change_pct",
    )


def _yield_by_slice(
    warehouse: Warehouse, slices: Sequence[Slice], start: date, end: date
) -> DataFrame:
    reports = warehouse.reports(first=start, last=end)
    totals = warehouse.totals(
        reports,
        SLICE_QUARTER_KEYS,
        _slice_tags(slices),
        total_yield_mt=F.sum("yield_mt"),
    )
    return _with_qoq_change(totals, ["slice_name"], "total_yield_mt")


def _revenue_by_slice(
    warehouse: Warehouse,
    slices: Sequence[Slice],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    prices = (
        warehouse.table("crop_prices")
        .groupBy("crop_id")
        .agg(F.max("price_ngn_mt").alias("price"))
    )
    totals = warehouse.totals(
        warehouse.reports(first=start, last=end).join(
            broadcast_if_small(prices), "crop_id", "left"
        ),
        SLICE_QUARTER_KEYS,
        _slice_tags(slices),
        revenue=expr("sum(yield_mt * price)"),
        unpriced_yield_mt=expr("sum(if(price IS NULL, yield_mt, 0))"),
    )
    return _with_qoq_change(totals, ["slice_name"], "revenue").withColumn(
        "revenue_m_ngn", col("revenue") / 1e6
    )


def revenue_card(warehouse: Warehouse) -> DataFrame:
    """Return quarterly revenue in millions at each crop's highest price, its change and the active farm count."""
    active_farms = warehouse.farms.agg(count_if("is_active")).scalar()
    return _revenue_by_slice(warehouse, UNFILTERED).select(
        "quarter_str",
        "revenue_m_ngn",
        "unpriced_yield_mt",
        "change_pct",
        active_farms.alias("active_farms"),
    )


def _utilisation_by_slice(
    warehouse: Warehouse,
    slices: Sequence[Slice],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    bookings = warehouse.bookings(start, end)
    measures = {
        name: sum_measure(bookings, name, row_expr)
        for name, row_expr in INPUT_COST_EXPRS.items()
    }
    totals = warehouse.totals(
        bookings, SLICE_QUARTER_KEYS, _slice_tags(slices), **measures
    )
    costs = ("actual_cost_ngn", "planned_cost_ngn")
    return with_quarter(totals).withColumns(
        {"utilisation_pct": percent(*costs), "gap_pct": percent_change(*costs)}
    )


def utilisation_card(warehouse: Warehouse) -> DataFrame:
    """Return quarterly input usage against plan, weighted by cost because units differ. Skips incomplete bookings."""
    return _utilisation_by_slice(warehouse, UNFILTERED).select(
        "quarter_str",
        "n_costed",
        "n_skipped",
        "planned_cost_ngn",
        "actual_cost_ngn",
        "utilisation_pct",
        "gap_pct",
    )


def _completeness_by_slice(
    warehouse: Warehouse,
    slices: Sequence[Slice],
    scope: AuditScope,
    baseline: str | None,
) -> DataFrame:
    tags = _slice_tags(slices)
    quarters = lit(
        [shift_month(scope.first_day, offset) for offset in range(0, scope.months, 3)]
    )
    pairs = (
        expected_farm_crop_pairs(warehouse, scope)
        .withColumns(tags)
        .groupBy("slice_name")
        .count()
    )
    expected = pairs.select(
        "slice_name",
        explode(quarters).alias("quarter_start"),
        expr("3 * count AS slots"),
    )
    reports = in_scope_reports(warehouse, scope)
    submitted_by_pair = reports.groupBy("farm_id", "crop_id", "quarter_start").agg(
        sum_measure(reports, "n_reports", "1").alias("submitted"),
        bit_count(month_bitmask()).alias("filled"),
    )
    submitted_by_slice = (
        warehouse.resolve(submitted_by_pair)
        .filter("is_active")
        .withColumns(tags)
        .groupBy(*SLICE_QUARTER_KEYS)
        .agg(F.sum("submitted").alias("submitted"), F.sum("filled").alias("filled"))
    )
    counts = (
        expected.join(submitted_by_slice, SLICE_QUARTER_KEYS, "left")
        .selectExpr(
            "*",
            "nvl(submitted, 0) AS records_submitted",
            "slots - nvl(filled, 0) AS missing_records",
        )
        .selectExpr("*", "records_submitted + missing_records AS expected_records")
        .withColumn(
            "completeness_pct", percent("records_submitted", "expected_records")
        )
    )
    is_baseline = col("quarter_start") == (
        parse_quarter_bounds(baseline)[0] if baseline else scope.first_day
    )
    baseline_pct = F.max(when(is_baseline, col("completeness_pct"))).over(
        Window.partitionBy("slice_name")
    )
    return with_quarter(counts).withColumn(
        "vs_baseline", col("completeness_pct") - baseline_pct
    )


def completeness_card(
    warehouse: Warehouse, scope: AuditScope = AuditScope(), baseline: str | None = None
) -> DataFrame:
    """Compare quarterly reporting completeness with ``baseline``, which defaults to the first audited quarter."""
    return _completeness_by_slice(warehouse, UNFILTERED, scope, baseline).select(
        "quarter_str",
        "expected_records",
        "records_submitted",
        "missing_records",
        "completeness_pct",
        "vs_baseline",
    )


def headline_cards(
    warehouse: Warehouse,
    quarter: str,
    slices: Sequence[Slice] = UNFILTERED,
    scope: AuditScope = AuditScope(),
    baseline: str | None = None,
) -> DataFrame:
    """Return the four KPI cards for ``quarter`` per slice. The same filters apply to the comparison quarters."""
    start, end = parse_quarter_bounds(quarter)
    baseline_start, baseline_end = (
        parse_quarter_bounds(baseline) if baseline else quarter_bounds(scope.first_day)
    )
    report_date_range = min(shift_month(start, -3), baseline_start), max(
        end, baseline_end
    )
    warehouse = roll_up(
        warehouse.narrowed(slices), report_date_range, booking_days=(start, end)
    )
    cards = {
        "yield": _yield_by_slice(warehouse, slices, shift_month(start, -3), end),
        "revenue": _revenue_by_slice(warehouse, slices, shift_month(start, -3), end),
        "utilisation": _utilisation_by_slice(warehouse, slices, start, end),
        "completeness": _completeness_by_slice(warehouse, slices, scope, baseline),
    }
    return select_headlines(cards, quarter, [slice_.name for slice_ in slices])


def select_headlines(
    cards: Mapping[str, DataFrame], quarter: str, slice_names: Sequence[str]
) -> DataFrame:
    """Return one ``headline`` and ``delta`` per slice and card, null where the card has no row for ``quarter``."""
    headlines = union_all(
        cards[card]
        .filter(col("quarter_str") == quarter)
        .selectExpr(
            "slice_name",
            f"'{card}' AS card",
            f"double({headline}) AS headline",
            f"{delta} AS delta",
        )
        for card, (headline, delta) in CARD_METRICS.items()
    )
    slices_df = literal_table(headlines.sparkSession, slice_name=slice_names)
    all_cards = slices_df.withColumn("card", explode(lit(list(CARD_METRICS))))
    return all_cards.join(headlines, ["slice_name", "card"], "left")
