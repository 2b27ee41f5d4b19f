"""Compact the small files left by incremental loads to keep lookups fast.

Each load adds a folder to every partition it writes to, including old partitions when data arrives late. Compaction
merges a partition's small-file folders into one and re-sorts the rows. Folders of large files are skipped, so a few
late reports never trigger a rewrite of a whole quarter. Old files remain until a retention job deletes them, and the
swap is a single atomic commit, so readers always see complete tables, even if the job is interrupted.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, regexp_replace

from fieldmetrics.operators.frames import union_all
from fieldmetrics.operators.numbering import last_ids_kept
from fieldmetrics.plans.farm_copies import COPY_OF, append_to_copy, copies_kept
from fieldmetrics.plans.sql_access import refresh_catalog
from fieldmetrics.plans.stored_reports import rows_unchanged
from fieldmetrics.plans.tables import append_rows, replace_rows
from fieldmetrics.reports.lookups import MAIN_MEASURE
from fieldmetrics.session import run_concurrently
from fieldmetrics.sources.layout import partition_columns
from fieldmetrics.sources.schemas import FACTS, TABLES
from fieldmetrics.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)

# Target size for compacted files. Files under a quarter of this size are considered small.
TARGET_FILE_BYTES = 128 * 1024 * 1024
_FACT_BY_COPY_NAME = {COPY_OF[table.name]: table for table in FACTS}


def compact(store: Store, *names: str, file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact the given tables in a single commit and return the reduction in folder count.

    Compaction is idempotent and leaves the data unchanged. Fact tables with a different partition layout are fully
    rewritten.
    """
    with store.transaction() as txn, rows_unchanged(txn), copies_kept(
        txn
    ), last_ids_kept(txn, names):
        folder_count_before = sum(len(txn.folders(name)) for name in names)
        run_concurrently(
            store.spark,
            [partial(_compact_table, txn, name, file_bytes) for name in names],
        )
    refresh_catalog(store)
    return folder_count_before - sum(len(txn.folders(name)) for name in names)


def compact_facts(store: Store, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact both fact tables and return a monthly reconciliation report.

    The report has one row per ``table_name`` and ``month_key``, with ``rows_before`` and ``rows_after`` read back from
    storage, the ``total`` yield or quantity after compaction, and table-level ``files_before`` and ``files_after``.
    """
    before = store.snapshot()
    compact(store, *(table.name for table in FACTS), file_bytes=file_bytes)
    after = store.snapshot()

    def reconcile_table(name: str) -> DataFrame:
        month_expr = "int(date_id div 100) AS month_key"
        before_df = before.read(name).selectExpr(
            month_expr, "false AS is_new", "NULL AS amount"
        )
        after_df = after.read(name).selectExpr(
            month_expr, "true AS is_new", f"{MAIN_MEASURE[name]} AS amount"
        )
        agg_exprs = (
            "count_if(NOT is_new) AS rows_before",
            "count_if(is_new) AS rows_after",
            "sum(amount) AS total",
        )
        monthly_df = (
            before_df.union(after_df).groupBy("month_key").agg(*map(expr, agg_exprs))
        )
        file_count_exprs = (
            f"{count_data_files(before, name)}L AS files_before",
            f"{count_data_files(after, name)}L AS files_after",
        )
        return monthly_df.selectExpr(f"'{name}' AS table_name", "*", *file_count_exprs)

    return union_all(
        run_concurrently(
            store.spark, [partial(reconcile_table, table.name) for table in FACTS]
        )
    )


def count_data_files(snapshot: Snapshot, name: str) -> int:
    """Return the number of data files in a table."""
    return sum(
        file_count
        for file_count, _ in _get_partition_sizes(
            snapshot.store, snapshot.folders(name)
        ).values()
    )


def _get_partition_sizes(
    store: Store, folders: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """Return the file count and total bytes per folder. Files are listed on the cluster without being opened."""
    if not folders:
        return {}
    files_df = (
        store.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(folders))
    )
    sizes_df = files_df.groupBy(regexp_replace("path", "/[^/]*$", "")).agg(
        count("*"), F.sum("length")
    )
    return {
        folder: (file_count, size) for folder, file_count, size in sizes_df.collect()
    }


def _compact_table(changes: Transaction, name: str, file_bytes: int) -> None:
    fact_table = TABLES[name] if TABLES.get(name) in FACTS else None
    partition_by = changes.tables[name].partition_by
    if fact_table and partition_by != list(partition_columns(fact_table)):
        replace_rows(changes, fact_table, changes.read(name))
        return
    fragmented = [
        folders
        for folders in changes.folders_by(name, *partition_by).values()
        if len(folders) > 1
    ]
    sizes = _get_partition_sizes(
        changes.store, [folder for folders in fragmented for folder in folders]
    )
    small_folders = {
        folder
        for folder, (file_count, size) in sizes.items()
        if 4 * size < file_count * file_bytes
    }
    partitions = [
        candidates
        for folders in fragmented
        if len(candidates := small_folders.intersection(folders)) > 1
    ]
    if not partitions:
        return
    input_folders = sorted(set().union(*partitions))
    df = changes.read(name, input_folders)
    if fact_table:
        append_rows(
            changes,
            fact_table,
            df,
            tasks=ceil(sum(sizes[folder][1] for folder in input_folders) / file_bytes),
        )
    elif name in _FACT_BY_COPY_NAME:
        append_to_copy(changes, _FACT_BY_COPY_NAME[name], df)
    else:
        changes.append(name, df.hint("rebalance", *partition_by), partition_by)
    changes.forget(name, input_folders)
    log.info(
        "Merged %d folders of %s into %d", len(input_folders), name, len(partitions)
    )
