"""Test data builders and helpers for simulating crashes and inspecting query plans."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from fieldmetrics import Store, Warehouse
from fieldmetrics.functions.dates import shift_month
from fieldmetrics.operators.frames import decimals_to_doubles
from fieldmetrics.sources.panel import prepare_panel
from fieldmetrics.sources.schemas import FARM_PANEL, INBOX_BY_TABLE, TABLES, Table
from fieldmetrics.sources.tables import date_dimension
from tests.odd_tables import make_arrow_table

DIMENSION_ROWS = {
    "dim_farm": [
        {
            "farm_code": f"F{name}",
            "farm_name": name,
            "state": "North",
            "is_active": True,
        }
        for name in "ABCD"
    ],
    "dim_crop": [
        {"crop_code": name[:3], "crop_name": name}
        for name in ("Oil Palm", "Maize", "Cassava")
    ],
    "dim_input_type": [
        {"input_code": "NPK", "input_name": "Granules"},
        {"input_code": "LAB", "input_name": "Crew"},
    ],
}
DEFAULT_VALUES = {
    "date_id": 20250101,
    "farm_id": 1,
    "crop_id": 1,
    "input_id": 1,
    "period_type": "MONTHLY",
}


def fill_row_defaults(
    table_name: str, rows: list[dict], first_id: int = 1
) -> list[dict]:
    """Add sequential IDs and default key values to rows of ``table_name``. Other omitted columns are null."""
    id_column = next(
        table.id_column
        for table in (*TABLES.values(), *INBOX_BY_TABLE.values())
        if table.name == table_name
    )
    return [
        DEFAULT_VALUES | {id_column: row_id} | row
        for row_id, row in enumerate(rows, first_id)
    ]


def make_df(
    spark: SparkSession, table: Table, rows: list[dict], first_id: int = 1
) -> DataFrame:
    """Build a DataFrame from ``rows`` after applying :func:`fill_row_defaults`."""
    return spark.createDataFrame(
        make_arrow_table(table, fill_row_defaults(table.name, rows, first_id))
    )


def make_warehouse(spark: SparkSession, **tables: list[dict]) -> Warehouse:
    """Build a warehouse from the given rows. Dimensions default to farms A to D, three crops and two inputs."""
    rows_by_table = DIMENSION_ROWS | tables
    return Warehouse(
        lambda name: make_df(spark, TABLES[name], rows_by_table.get(name, []))
    ).with_tables(dim_date=date_dimension(spark))


def make_panel(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a prepared panel from observations spread over several partitions."""
    return prepare_panel(make_df(spark, FARM_PANEL, rows).repartition(3))


def make_monthly_series(
    farm: str, yields, start_date: date = date(2022, 1, 1)
) -> list[dict]:
    """Build observation rows for one farm over consecutive months."""
    return [
        {
            "farm": farm,
            "crop": "Maize",
            "obs_date": shift_month(start_date, offset),
            "yield_mt": value,
        }
        for offset, value in enumerate(yields)
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars for a single column. Decimals are cast to floats."""
    selected_df = decimals_to_doubles(df.select(*columns or df.columns))
    return [row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()]


def find_entry_points(*modules) -> dict[str, Callable]:
    """Return the public functions in ``modules`` whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame, table: str) -> int:
    """Execute the query and return the number of rows output by its Parquet scans of ``table``."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            location = node.relation().location().rootPaths().mkString(" ")
            return (
                node.metrics().apply("numOutputRows").value()
                if f"/{table}" in location
                else 0
            )
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def local_path(uri: str) -> Path:
    """Convert a ``file:`` URI to a local filesystem path."""
    return Path(uri.removeprefix("file:"))


def corrupt_table_files(store: Store, table: str, exclude: str) -> None:
    """Overwrite a table's Parquet files with invalid bytes, skipping folders whose path contains ``exclude``."""
    for folder in store.snapshot().folders(table):
        if exclude not in folder:
            for file in local_path(folder).glob("*.parquet"):
                file.write_bytes(b"x" * file.stat().st_size)


class Stopped(Exception):
    """Raised to simulate a job crash."""


class CrashBeforeCommitStore(Store):
    """A store that simulates a crash after all files are written but before any are committed."""

    def commit(self, changes) -> None:
        raise Stopped


class CrashAfterCommitStore(Store):
    """A store that simulates a crash right after the commit, before the job can report success."""

    def commit(self, changes) -> None:
        super().commit(changes)
        raise Stopped


def run_and_crash_before_commit(store: Store, job: Callable[[Store], object]) -> None:
    """Run a job against the store's root folder and simulate a crash before it commits."""
    with pytest.raises(Stopped):
        job(CrashBeforeCommitStore(store.spark, store.root))
