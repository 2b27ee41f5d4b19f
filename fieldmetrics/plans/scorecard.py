"""Materialise the quarterly scorecard and refresh it incrementally from new and late-arriving reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count, isnull, lit, when

from fieldmetrics.functions.dates import quarter_bounds
from fieldmetrics.operators.frames import widen_decimals
from fieldmetrics.operators.merging import upsert
from fieldmetrics.reports.performance import scorecard_figures, scorecard_totals
from fieldmetrics.reports.views import with_quarter
from fieldmetrics.session import MAX_BROADCAST_ROWS, materialise
from fieldmetrics.sources.store import Store
from fieldmetrics.sources.warehouse import Warehouse

SCORECARD_TABLE = "current_scorecard"
KEYS = ["quarter_str", "farm_name", "state", "crop_name"]
GROUP_KEYS = ["quarter_start", "farm_name", "state", "crop_name"]
PARTITION_COLUMN = "quarter_str"


def write_scorecard(store: Store, warehouse: Warehouse) -> None:
    """Rebuild the scorecard table from all monthly reports."""
    scorecard_df = widen_decimals(
        scorecard_figures(scorecard_totals(warehouse, warehouse.reports()))
    )
    with store.transaction() as txn:
        txn.replace(
            SCORECARD_TABLE,
            scorecard_df.hint("rebalance", PARTITION_COLUMN),
            [PARTITION_COLUMN],
        )


def refresh_scorecard(
    store: Store, warehouse: Warehouse, batch_df: DataFrame
) -> DataFrame:
    """Upsert the scorecard rows affected by ``batch_df``, which must already be loaded into ``warehouse``.

    Affected groups are recomputed from the fact table, so rounding errors do not accumulate and the refresh is
    idempotent. Returns the scorecard with a ``merge_action`` column: ``kept``, ``updated`` or ``inserted``.
    """
    batch_warehouse = warehouse.with_tables(fact_yield=batch_df)
    groups_df = batch_warehouse.totals(
        batch_warehouse.reports(), GROUP_KEYS, arrivals=count("*")
    )
    affected_df = materialise(with_quarter(groups_df))
    with store.transaction() as txn:
        existing_keys_df = txn.read(SCORECARD_TABLE).select(
            *KEYS, lit(True).alias("was_stored")
        )
        if not affected_df.isEmpty():
            totals_df = scorecard_totals(
                warehouse, _get_reports_for_groups(warehouse, affected_df)
            ).join(affected_df, GROUP_KEYS, "left_semi")
            upsert(
                txn,
                SCORECARD_TABLE,
                materialise(widen_decimals(scorecard_figures(totals_df))),
                KEYS,
                PARTITION_COLUMN,
            )
    scorecard_df = txn.read(SCORECARD_TABLE)
    merge_action = (
        when(isnull("arrivals"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    joined_df = scorecard_df.join(
        affected_df.select(*KEYS, "arrivals"), KEYS, "left"
    ).join(existing_keys_df, KEYS, "left")
    return joined_df.select(*scorecard_df.columns, merge_action.alias("merge_action"))


def _get_reports_for_groups(warehouse: Warehouse, groups_df: DataFrame) -> DataFrame:
    """Return monthly reports for the groups' quarters, also filtered by farm if the IDs fit the broadcast limit."""
    quarters = groups_df.agg(collect_set("quarter_start")).first()[0]
    in_range_df = warehouse.reports(
        first=min(quarters), last=quarter_bounds(max(quarters))[1]
    )
    reports_df = in_range_df.filter(col("quarter_start").isin(quarters))
    farms_df = materialise(
        warehouse.farms.join(groups_df, "farm_name", "left_semi").select("farm_id")
    )
    return (
        reports_df.join(broadcast(farms_df), "farm_id", "left_semi")
        if farms_df.count() <= MAX_BROADCAST_ROWS
        else reports_df
    )
