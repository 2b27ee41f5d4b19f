"""Deduplication of harvest reports that were submitted more than once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from fieldmetrics.operators.windows import find_superseded_rows
from fieldmetrics.plans.tables import replace_rows
from fieldmetrics.session import broadcast_if_small, materialise, run_concurrently
from fieldmetrics.sources.schemas import FACT_YIELD
from fieldmetrics.sources.store import Store

ARCHIVE_TABLE = "fact_yield_archive"

# Versions of one report match on all of these columns, while reports for different blocks of a farm do not.
# The reported yield is excluded because a correction may change it.
REPORT_DEDUP_KEYS = (
    "date_id",
    "farm_id",
    "crop_id",
    "period_type",
    "area_planted_ha",
    "area_harvested_ha",
    "target_yield_mt",
    "rainfall_mm",
    "avg_temp_c",
)


def deduplicate_reports(store: Store, facts_df: DataFrame | None = None) -> DataFrame:
    """Overwrite the fact table with the latest version of each report and archive the superseded versions.

    ``facts_df`` defaults to the stored fact table. Versions are ordered by ``created_at`` (null is oldest) and then
    by id. Returns the removed versions with ``kept_yield_id``, ``n_versions`` and ``yield_change_mt`` (the latest
    yield minus the removed one).
    """
    version = struct("created_at", "yield_id", "yield_mt")
    audit_exprs = (
        "newest.yield_id AS kept_yield_id",
        "n_versions",
        "newest.yield_mt - yield_mt AS yield_change_mt",
    )
    with store.transaction() as txn:
        facts_df = (txn.read(FACT_YIELD.name) if facts_df is None else facts_df).select(
            *FACT_YIELD.columns
        )
        superseded_df = find_superseded_rows(
            facts_df, REPORT_DEDUP_KEYS, "yield_id", version
        )
        removed_df = materialise(
            superseded_df.selectExpr(*facts_df.columns, *audit_exprs)
        )
        latest_df = facts_df.join(
            broadcast_if_small(removed_df.select("yield_id"), removed_df.count()),
            "yield_id",
            "left_anti",
        )
        writes = [
            partial(replace_rows, txn, FACT_YIELD, latest_df),
            partial(txn.append, ARCHIVE_TABLE, removed_df),
        ]
        run_concurrently(store.spark, writes)
    return removed_df
