"""Window calculations, including variants for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc_nulls_first,
    explode,
    floor,
    lag,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
    year,
    zeroifnull,
)

from fieldmetrics.functions.dates import month_index
from fieldmetrics.operators.frames import join_null_safe, unique_column_name
from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.operators.numbering import number_rows

BLOCK_ROWS = 10_000
SALT_BUCKETS = 1024


def lag_by_months(
    column: Column | str, keys: Sequence[str], period_start: str, months: int
) -> Column:
    """Return the value of the period that began exactly ``months`` earlier, or null if the series has no such row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(month_index(period_start))
        .rangeBetween(-months, -months)
    )
    return F.max(column).over(window)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def with_lags_and_ytd(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    depth: int,
) -> DataFrame:
    """Add ``previous_1`` to ``previous_<depth>`` and ``year_to_date`` within groups that each fit in a task.

    ``order_by`` must start with the date column and uniquely identify a row. Rows with the same date share their
    year-to-date total. The year is prepended to the sort order, so that both windows reuse one sort.
    """
    year_column = unique_column_name(df, "_year")
    lagged_df = df.withColumn(year_column, year(order_by[0])).select(
        "*", *_lag_columns(keys, [year_column, *order_by], value_column, depth)
    )
    return lagged_df.select(
        "*", _year_to_date(keys, year_column, order_by[0], value_column)
    ).drop(year_column)


def with_lags_and_ytd_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    depth: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the same columns as :func:`with_lags_and_ytd` for groups of any size.

    The sorted rows are split into blocks, each of which also includes the preceding ``depth`` rows. Running totals
    are computed from daily sums, so that window has at most one row per group and day.
    """
    numbered_df, _ = number_rows(df, [*keys, *order_by], "_position")
    primary_block, last_block = (
        floor((col("_position") + offset) / block_rows) for offset in (0, depth)
    )
    lagged_df = (
        numbered_df.withColumn("_block", explode(sequence(primary_block, last_block)))
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_block"
        )
        .select("*", *_lag_columns([*keys, "_block"], order_by, value_column, depth))
        .filter(col("_block") == primary_block)
        .drop("_block", "_position")
    )
    date_column = order_by[0]
    daily_df = numbered_df.groupBy(*keys, date_column).agg(
        F.sum(value_column).alias(value_column)
    )
    ytd_df = daily_df.select(
        *keys,
        date_column,
        _year_to_date(keys, year(date_column), date_column, value_column),
    )
    return join_lookup(lagged_df, ytd_df, [*keys, date_column], order_by)


def _lag_columns(
    keys: Sequence[str], order_by: Sequence[str], value_column: str, depth: int
) -> list[Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return [
        lag(value_column, offset).over(window).alias(f"previous_{offset}")
        for offset in range(1, depth + 1)
    ]


def _year_to_date(
    keys: Sequence[str], year_column: Column | str, date_column: str, value_column: str
) -> Column:
    return (
        F.sum(value_column)
        .over(Window.partitionBy(*keys, year_column).orderBy(date_column))
        .alias("year_to_date")
    )


def with_rank_and_mean(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``rank`` (descending, nulls first, gaps after ties) and ``group_mean`` of a rounded ``value_column``.

    The window runs over counts per distinct value. Rounded values have low cardinality regardless of group size.
    """
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(desc_nulls_first(value_column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts_df = df.groupBy(*keys, value_column).agg(
        count("*").alias("_rows"), count(value_column).alias("_values")
    )
    group_total = (
        F.sum(col(value_column) * col("_values")).over(group_window).cast("double")
    )
    ranks_df = counts_df.select(
        *keys,
        value_column,
        (zeroifnull(F.sum("_rows").over(preceding_window)) + 1).alias("rank"),
        try_divide(group_total, F.sum("_values").over(group_window)).alias(
            "group_mean"
        ),
    )
    return join_lookup(df, ranks_df, [*keys, value_column], df.columns)


def find_superseded_rows(
    df: DataFrame, keys: Sequence[str], id_column: str, version: Column
) -> DataFrame:
    """Return rows superseded by a higher ``version`` with the same ``keys``, adding ``n_versions`` and ``newest``.

    The join is salted to handle skew. Each group's summary is replicated only to the salt buckets that its rows use,
    which spreads hot keys over many tasks without inflating ordinary groups.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(id_column), lit(SALT_BUCKETS)))
    duplicate_keys_df = (
        salted_df.groupBy(*keys)
        .agg(
            count("*").alias("n_versions"),
            F.max(version).alias("newest"),
            collect_set("_salt").alias("_salt"),
        )
        .filter("n_versions > 1")
        .withColumn("_salt", explode("_salt"))
    )
    return (
        join_null_safe(salted_df, duplicate_keys_df, [*keys, "_salt"])
        .filter(version < col("newest"))
        .drop("_salt")
    )
