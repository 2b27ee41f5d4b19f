"""Readers for source tables and builders for small generated tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, date_add, expr, lit, month

from fieldmetrics.functions.dates import date_key, key_of, month_name, quarter_label
from fieldmetrics.sources.layout import HIGHEST_KEY, LOWEST_KEY
from fieldmetrics.sources.schemas import Table

# Default range of the warehouse's date dimension.
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2026, 12, 31)


def table_path(folder: str, table: Table) -> str:
    """Return the path of a source table, which may be a single Parquet file or a directory."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def literal_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build a local relation from labels or parameters. It is embedded in the plan and needs no Python worker."""
    return spark.createDataFrame(pa.table(columns))


def date_dimension(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Build a date dimension with one row per day, bounds inclusive. Weeks are ISO weeks; Sunday is weekday 0."""
    if key_of(first_day) < LOWEST_KEY or key_of(last_day) > HIGHEST_KEY:
        raise ValueError(f"A calendar must lie between {LOWEST_KEY} and {HIGHEST_KEY}.")
    day_offsets = spark.range((last_day - first_day).days + 1, numPartitions=1)
    day = col("full_date")
    return day_offsets.select(
        date_add(lit(first_day), col("id").cast("int")).alias("full_date")
    ).select(
        date_key(day).alias("date_id"),
        day,
        expr("smallint(year(full_date)) AS year"),
        expr("smallint(quarter(full_date)) AS quarter"),
        quarter_label(day).alias("quarter_str"),
        expr("smallint(month(full_date)) AS month_num"),
        month_name(month(day)).alias("month_name"),
        expr("smallint(weekofyear(full_date)) AS week_num"),
        expr("smallint(dayofweek(full_date) - 1) AS day_of_week"),
        expr("dayofweek(full_date) IN (1, 7) AS is_weekend"),
    )


def month_spine(spark: SparkSession, first_day: date, n_months: int) -> DataFrame:
    """Generate ``n_months`` consecutive ``month_start`` values, starting with the month of ``first_day``."""
    month_start = add_months(lit(first_day.replace(day=1)), col("id").cast("int"))
    return spark.range(n_months, numPartitions=1).select(
        month_start.alias("month_start")
    )
