"""Helpers for writing a job's output tables and counting their rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, zeroifnull

from fieldmetrics.operators.frames import decimals_to_doubles, union_all
from fieldmetrics.session import run_concurrently
from fieldmetrics.sources.store import Store, Transaction
from fieldmetrics.sources.tables import literal_table


def publish(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table and read back the committed result."""
    with store.transaction() as txn:
        txn.replace(name, df)
    return txn.read(name)


def write_reports(
    txn: Transaction, report_builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Build the reports concurrently, each overwriting the table of the same name."""

    def write_report(name: str) -> None:
        txn.replace(name, decimals_to_doubles(report_builders[name]()))

    run_concurrently(
        txn.store.spark, [partial(write_report, name) for name in report_builders]
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each table, computed in a single job."""
    names_df = union_all(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    counts_df = literal_table(names_df.sparkSession, name=list(tables)).join(
        names_df.groupBy("name").count(), "name", "left"
    )
    return counts_df.select("name", zeroifnull("count").alias("row_count"))
