"""Consecutive row numbers and surrogate ids without moving the rows into one partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    spark_partition_id,
)

from fieldmetrics.functions.matrices import array_literal
from fieldmetrics.session import materialise
from fieldmetrics.sources.store import Transaction


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    start: int = 1,
    conditions: Sequence[Column] = (),
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Add consecutive row numbers. Return the DataFrame, its row count and a match count for each of ``conditions``.

    Each sorted partition is numbered locally and offset by the sizes of the preceding partitions. The sorted rows are
    checkpointed first, so a retried task cannot assign different numbers.
    """
    id_columns = {
        "_slice": spark_partition_id(),
        "_stamp": monotonically_increasing_id(),
    }
    sorted_df = materialise(df.orderBy(*order_by).withColumns(id_columns))
    stats = sorted(
        sorted_df.groupBy("_slice")
        .agg(F.min("_stamp"), count("*"), *map(count_if, conditions))
        .collect()
    )
    offsets = [0] * (stats[-1]["_slice"] + 1 if stats else 0)
    row_count = 0
    for partition_id, min_id, partition_size, *_ in stats:
        offsets[partition_id] = start + row_count - min_id
        row_count += partition_size
    row_number = col("_stamp") + array_literal(offsets, "bigint")[col("_slice")]
    match_counts = (
        sum(row[index] for row in stats) for index in range(3, 3 + len(conditions))
    )
    return (
        sorted_df.withColumn(output_column, row_number).drop(*id_columns),
        row_count,
        *match_counts,
    )


def get_id_high_water_mark(changes: Transaction, table: str, id_column: str) -> int:
    """Return the highest id ever used in a stored table.

    The high-water mark is committed with the table, which is only scanned if a later write has made the mark stale.
    """
    max_id = changes.progress.get(f"{table}_last_id", 0)
    if not _is_high_water_mark_current(changes, table):
        max_id = max(max_id, changes.read(table).agg(F.max(id_column)).first()[0] or 0)
    return max_id


def set_id_high_water_mark(changes: Transaction, table: str, max_id: int) -> None:
    """Record the highest id that this transaction assigns to a table's rows."""
    changes.progress |= {
        f"{table}_last_id": max_id,
        f"{table}_last_id_write": changes.version + 1,
    }


def _is_high_water_mark_current(changes: Transaction, table: str) -> bool:
    return changes.last_write(table) <= changes.progress.get(
        f"{table}_last_id_write", 0
    )


@contextmanager
def last_ids_kept(changes: Transaction, tables: Sequence[str]) -> Iterator[None]:
    """Preserve current id high-water marks across writes that only move rows between folders, avoiding a rescan."""
    up_to_date_tables = [
        table for table in tables if _is_high_water_mark_current(changes, table)
    ]
    yield
    for table in up_to_date_tables:
        if not _is_high_water_mark_current(changes, table):
            set_id_high_water_mark(changes, table, changes.progress[f"{table}_last_id"])


def assign_ids(
    changes: Transaction,
    table: str,
    id_column: str,
    df: DataFrame,
    order_by: Sequence[str],
) -> tuple[DataFrame, int]:
    """Assign a table's next surrogate ids to new rows sorted by ``order_by``. Return the rows and their count."""
    max_id = get_id_high_water_mark(changes, table, id_column)
    numbered_df, row_count = number_rows(df, order_by, id_column, start=max_id + 1)
    set_id_high_water_mark(changes, table, max_id + row_count)
    return numbered_df, row_count
