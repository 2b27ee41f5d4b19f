"""Business measures: stored ratios, performance statuses and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, substring_index, when

from fieldmetrics.functions.arithmetic import percent_margin, fast_rounded_ratio

# Performance statuses, and the minimum attainment percentages for the first two.
ON_TRACK = "On Track"
AT_RISK = "At Risk"
BELOW_TARGET = "Below Target"
ON_TRACK_FROM, AT_RISK_FROM = 95, 80

# Input utilisation upper bounds as a percentage of plan: short (exclusive), low (exclusive), on plan (inclusive).
SHORT_BELOW = 80
LOW_BELOW = 90
ON_PLAN_UP_TO = 100

# Monthly rainfall bands in millimetres.
RAINFALL_EDGES = (0, 60, 90, 120, 160, 200, 350)
RAINFALL_LABELS = ("<60mm", "60-90", "90-120", "120-160", "160-200", "200+")

# Z-score for a two-sided 95% interval.
Z_95 = 1.96

# Lookback window for late-arriving reports in the weekly summary.
LOOK_BACK_DAYS = 14

# Dashboard labels shown when no filter is applied.
ALL_FARMS = "All Subsidiaries"
ALL_CROPS = "All Crops"


def yield_per_ha(yield_mt: Column, harvested_ha: Column) -> Column:
    """Return tonnes per harvested hectare to 3 decimal places; null unless the area is positive."""
    return when(harvested_ha > 0, fast_rounded_ratio(yield_mt, harvested_ha, 3))


def attainment_pct(yield_mt: Column, target_mt: Column) -> Column:
    """Return a report's yield as a percentage of target, to 2 decimal places; null unless the target is positive."""
    return when(target_mt > 0, fast_rounded_ratio(yield_mt, target_mt, 2, factor=100))


def utilisation_pct(actual_qty: Column, planned_qty: Column) -> Column:
    """Return a booking's usage as a percentage of plan, to 2 decimal places; null unless the plan is positive."""
    return when(
        planned_qty > 0, fast_rounded_ratio(actual_qty, planned_qty, 2, factor=100)
    )


def input_cost(quantity: Column, unit_cost: Column) -> Column:
    """Return quantity times unit cost, rounded to 2 decimal places."""
    return F.round(quantity * unit_cost, 2)


def derived_columns(table_name: str) -> dict[str, Column]:
    """Return a fact table's row-level derived columns by name, or an empty dict for other tables."""
    if table_name == "fact_yield":
        return {
            "yield_per_ha": yield_per_ha(col("yield_mt"), col("area_harvested_ha")),
            "attainment_pct": attainment_pct(col("yield_mt"), col("target_yield_mt")),
        }
    if table_name == "fact_inputs":
        return {
            "total_cost_ngn": input_cost(col("actual_qty"), col("unit_cost_ngn")),
            "utilisation_pct": utilisation_pct(col("actual_qty"), col("planned_qty")),
        }
    return {}


def performance_flag(
    attainment: Column,
    on_track_threshold: int = ON_TRACK_FROM,
    at_risk_threshold: int = AT_RISK_FROM,
) -> Column:
    """Map an attainment percentage to a performance status. Null attainment counts as below target."""
    return (
        when(attainment >= on_track_threshold, ON_TRACK)
        .when(attainment >= at_risk_threshold, AT_RISK)
        .otherwise(BELOW_TARGET)
    )


def performance_of_totals(yield_mt: Column | str, target_mt: Column | str) -> Column:
    """Return the performance status of total yield against total target, using the unrounded ratio."""
    return (
        when(percent_margin(yield_mt, target_mt, ON_TRACK_FROM) >= 0, ON_TRACK)
        .when(percent_margin(yield_mt, target_mt, AT_RISK_FROM) >= 0, AT_RISK)
        .otherwise(BELOW_TARGET)
    )


def plan_band(actual: Column | str, planned: Column | str) -> Column:
    """Classify the unrounded actual-to-plan ratio as ``short``, ``low``, ``on_plan`` or ``over``; null if undefined."""
    plan_margin = percent_margin(actual, planned, ON_PLAN_UP_TO)
    return (
        when(percent_margin(actual, planned, SHORT_BELOW) < 0, "short")
        .when(percent_margin(actual, planned, LOW_BELOW) < 0, "low")
        .when(plan_margin <= 0, "on_plan")
        .when(plan_margin > 0, "over")
    )


def progress_bar_pct(pct: Column) -> Column:
    """Cap a percentage at 100 for a progress bar, preserving nulls."""
    return when(pct > 100, 100.0).otherwise(pct)


def band_number(value: Column, edges: Sequence[float] = RAINFALL_EDGES) -> Column:
    """Return the 1-based number of the ``(lower, upper]`` band containing ``value``; null if out of range."""
    band = when(value <= edges[0], None)
    for number, upper_edge in enumerate(edges[1:], start=1):
        band = band.when(value <= upper_edge, number)
    return band


def band_label(number: Column, labels: Sequence[str] = RAINFALL_LABELS) -> Column:
    """Look up a band number's label. ``get`` returns null for a null index, unlike ``element_at`` in ANSI mode."""
    return get(lit(list(labels)), number - 1)


def short_farm_name(farm_name: Column | str) -> Column:
    """Strip the location suffix, delimited by a spaced em dash, from a farm name."""
    return substring_index(farm_name, " — ", 1)
