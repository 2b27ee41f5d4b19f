"""Physical layout of the fact tables, used in place of indexes on date, period type, crop and farm.

Facts are partitioned by period type, quarter and crop, so filters on those columns prune unrelated files. Within a
partition, rows are sorted by month and then by farm, and written in small Parquet pages. Page statistics narrow a date
range to its months, and a farm to one page per month. A Bloom filter skips the files of crops that a farm does not
grow.

Layout columns are derived; the source columns are stored unchanged, even when their values are invalid. Readers use
the functions here to repeat their filters and join conditions on the layout columns. A filter on a dimension, such as
a crop name or a calendar day, then propagates to the facts through Spark's dynamic partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    make_date,
    pmod,
    substring,
    when,
    zeroifnull,
)

from fieldmetrics.session import estimate_size_bytes
from fieldmetrics.sources.schemas import PERIOD_TYPES, Table

PERIOD_FOLDER = "period_folder"
QUARTER_FOLDER = "quarter_folder"
CROP_FOLDER = "crop_folder"
# The date parsed from a fact's date key, or null if invalid. Enables Parquet predicate pushdown for date filters.
FACT_DATE = "fact_date"

# The date dimension must lie between these keys. Out-of-range keys are clamped to the first or last partition.
LOWEST_KEY, HIGHEST_KEY = 19000101, 20991231
# Crops are partitioned by id modulo this value, so invalid ids cannot inflate the partition count.
CROP_BUCKETS = 16
# Data up to this total size is written as one file per partition, with partitions written in parallel.
SINGLE_FILE_MAX_BYTES = 64 * 1024 * 1024

PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.bloom.filter.enabled#farm_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#farm_id": "10",
}


def _period_partition(period_type: Column) -> Column:
    return when(period_type.isin(*PERIOD_TYPES), period_type).otherwise("OTHER")


def _crop_partition(crop_id: Column) -> Column:
    return zeroifnull(pmod(crop_id, lit(CROP_BUCKETS)).cast("int"))


def _fact_date() -> Column:
    date_str_expr = (
        "concat_ws('-', date_id div 10000, date_id div 100 % 100, date_id % 100)"
    )
    return expr(
        f"if(date_id BETWEEN {LOWEST_KEY} AND {HIGHEST_KEY}, try_cast({date_str_expr} AS date), NULL)"
    )


def quarter_partition(date_id: Column) -> Column:
    """Encode year and quarter as one integer. It is monotonic in the date key, so key ranges map to partition ranges."""
    clamped_key = least(greatest(date_id, lit(LOWEST_KEY)), lit(HIGHEST_KEY))
    quarter = least(((clamped_key % 10_000 - 100) / 300).cast("int"), lit(3)) + 1
    return (clamped_key / 10_000).cast("int") * 10 + quarter


def quarter_partition_from_label(label: Column) -> Column:
    """Convert a quarter label such as ``Q1 2025`` to its partition value."""
    return substring(label, 4, 4).cast("int") * 10 + substring(label, 2, 1).cast("int")


def partition_start_date(partition: int) -> date:
    """Return the first day of a quarter partition."""
    return date(partition // 10, partition % 10 * 3 - 2, 1)


def periods_from_partition() -> dict[str, Column]:
    """Derive ``year`` and ``quarter_start`` from the partition column alone, so that filters on them prune partitions."""
    year = expr(f"int({QUARTER_FOLDER} div 10)")
    return {
        "year": year,
        "quarter_start": make_date(year, col(QUARTER_FOLDER) % 10 * 3 - 2, lit(1)),
    }


def partition_columns(table: Table) -> tuple[str, ...]:
    """Return a table's partition columns. Dimension tables are unpartitioned."""
    partition_by_column = {
        "period_type": PERIOD_FOLDER,
        "date_id": QUARTER_FOLDER,
        "crop_id": CROP_FOLDER,
    }
    return tuple(
        partition
        for column, partition in partition_by_column.items()
        if table.references and column in table.columns
    )


def layout_columns(table: Table) -> tuple[str, ...]:
    """Return the columns added by :func:`apply_layout`."""
    return (FACT_DATE, *partition_columns(table)) if partition_columns(table) else ()


def get_write_options(spark: SparkSession, table: Table) -> dict[str, str]:
    """Return a table's Parquet write options, excluding any already set in the session or cluster configuration."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return {
        name: value
        for name, value in PARQUET_OPTIONS.items()
        if partition_columns(table) and not hadoop_conf.get(name)
    }


def apply_layout(
    df: DataFrame, table: Table, num_tasks: int | None = None
) -> DataFrame:
    """Add the layout columns and sort for writing. Large inputs are range-partitioned, into ``num_tasks`` ranges if given.

    The farm sort direction alternates by month, so a page spanning two months still covers a narrow range of farms. The
    row id is the last sort key, so a heavily skewed farm is split across tasks.
    """
    if not partition_columns(table):
        return df
    layout_exprs = {
        FACT_DATE: _fact_date(),
        PERIOD_FOLDER: _period_partition(col("period_type")),
        QUARTER_FOLDER: quarter_partition(col("date_id")),
        CROP_FOLDER: _crop_partition(col("crop_id")),
    }
    # Prevent constant folding: given a constant partition column, Spark replaces this sort with one by partition only.
    always_true = F.hash(table.id_column) % 1 == 0
    df = df.withColumns(
        {name: when(always_true, layout_exprs[name]) for name in layout_columns(table)}
    )
    month_key = expr("date_id div 100")
    farm_key = expr("if(date_id div 100 % 2 = 0, ~farm_id, farm_id)")
    sort_keys = [
        *partition_columns(table),
        month_key,
        farm_key,
        "crop_id",
        "date_id",
        table.id_column,
    ]
    if estimate_size_bytes(df) <= SINGLE_FILE_MAX_BYTES:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            parallelism, *partition_columns(table)
        ).sortWithinPartitions(*sort_keys)
    return (
        df.repartitionByRange(num_tasks, *sort_keys).sortWithinPartitions(*sort_keys)
        if num_tasks
        else df.orderBy(*sort_keys)
    )


def filter_facts(
    facts: DataFrame,
    period_type: str | None = None,
    start_date_id: int | None = None,
    end_date_id: int | None = None,
) -> DataFrame:
    """Filter by period type and inclusive date key range, adding partition filters where those columns exist."""
    conditions = []
    if period_type is not None:
        conditions.append(col("period_type") == period_type)
        if PERIOD_FOLDER in facts.columns:
            conditions.append(col(PERIOD_FOLDER) == _period_partition(lit(period_type)))
    if start_date_id is not None:
        conditions.append(col("date_id") >= start_date_id)
        if QUARTER_FOLDER in facts.columns:
            conditions.append(
                col(QUARTER_FOLDER) >= quarter_partition(lit(start_date_id))
            )
    if end_date_id is not None:
        conditions.append(col("date_id") <= end_date_id)
        if QUARTER_FOLDER in facts.columns:
            conditions.append(
                col(QUARTER_FOLDER) <= quarter_partition(lit(end_date_id))
            )
    for condition in conditions:
        facts = facts.filter(condition)
    return facts


def id_predicate(facts: DataFrame, key: str, ids: Sequence[int]) -> Column:
    """Build a ``key IN ids`` predicate. For crop ids on partitioned facts, also filter on the crop partition."""
    condition = col(key).isin(list(ids))
    if key == "crop_id" and CROP_FOLDER in facts.columns:
        return condition & col(CROP_FOLDER).isin(
            sorted({crop_id % CROP_BUCKETS for crop_id in ids})
        )
    return condition


def join_dimension(
    facts: DataFrame, dim_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension on a foreign key and the layout columns derived from it. A date dimension must include ``day``."""
    derived_keys = {}
    if join_key == "date_id" and FACT_DATE in facts.columns:
        derived_keys = {
            FACT_DATE: col("day"),
            QUARTER_FOLDER: quarter_partition(col(join_key)),
        }
    if join_key == "crop_id" and CROP_FOLDER in facts.columns:
        derived_keys = {CROP_FOLDER: _crop_partition(col(join_key))}
    return facts.join(
        dim_df.withColumns(derived_keys) if derived_keys else dim_df,
        [join_key, *derived_keys],
        how,
    )
