"""The analysts' observation panel: one row per farm and month, with measures as doubles."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    month,
    nullif,
    quarter,
    try_divide,
    when,
    year,
)

from fieldmetrics.functions.arithmetic import finite_or_null, round_double
from fieldmetrics.functions.measures import band_label, band_number
from fieldmetrics.functions.text import (
    csv_fields,
    is_number,
    to_day,
    to_whole_number,
    unquote,
)
from fieldmetrics.sources.schemas import FARM_PANEL, Table
from fieldmetrics.sources.tables import table_path

RECORD_COLUMNS = {
    name: dtype
    for name, dtype in FARM_PANEL.columns.items()
    if name != FARM_PANEL.id_column
}


def check_schema(df: DataFrame, table: Table) -> DataFrame:
    """Validate and select the declared columns. Raise on a missing column or type mismatch instead of returning nulls."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in table.columns.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError(
            f"{table.name} does not match its schema: {'; '.join(mismatches)}."
        )
    return df.select(*table.columns)


def load_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read, validate and prepare the observations in a source directory."""
    return prepare_panel(
        check_schema(spark.read.parquet(table_path(source_dir, FARM_PANEL)), FARM_PANEL)
    )


def prepare_panel(observations: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, and add the calendar columns, ratios and rainfall band used in analyses.

    Unlike in the warehouse, yield per hectare uses *planted* area, and negative divisors are allowed.
    """
    cleaned = observations.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in observations.dtypes
            if dtype == "double"
        }
    )
    band = band_number(col("rainfall_mm"))
    return cleaned.withColumns(
        {
            "year": year("obs_date"),
            "month": month("obs_date"),
            "quarter": concat(lit("Q"), quarter("obs_date")),
            "attainment_pct": round_double(
                try_divide("yield_mt", "target_yield_mt") * 100, 1
            ),
            "yield_per_ha": round_double(try_divide("yield_mt", "area_planted_ha"), 2),
            "band_order": band,
            "rainfall_bin": band_label(band),
        }
    )


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse the CSV records in ``line_text`` into typed columns, skipping headers and empty lines.

    Adds ``status`` (``bad_shape``, ``bad_date``, ``bad_number`` or ``ok``). Parsed values are null unless it is ``ok``.
    """
    line = col("line_text")
    records = lines.filter(~line.isin("", ",".join(RECORD_COLUMNS)))

    raw_cols, parsed_cols, parse_failed = {}, {}, {}
    for index, (name, dtype) in enumerate(RECORD_COLUMNS.items()):
        field = unquote(get("_fields", index))
        raw_name = f"_text_{name}"
        raw_cols[raw_name] = (
            field if dtype in ("string", "date") else nullif(field, lit("NaN"))
        )
        parsed_cols[name] = _try_parse(col(raw_name), dtype)
        parse_failed[name] = isnotnull(raw_name) & isnull(name)
    status = (
        when(isnull("_fields"), "bad_shape")
        .when(parse_failed.pop("obs_date"), "bad_date")
        .when(reduce(operator.or_, parse_failed.values()), "bad_number")
        .otherwise("ok")
    )
    return (
        records.withColumn("_fields", csv_fields(line, len(RECORD_COLUMNS)))
        .withColumns(raw_cols)
        .withColumns(parsed_cols)
        .withColumn("status", status)
        .selectExpr(
            *lines.columns,
            "status",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in parsed_cols),
        )
    )


def _try_parse(text: Column, dtype: str) -> Column:
    """Parse ``text`` as ``dtype``, returning null if it is invalid."""
    if dtype == "double":
        return when(is_number(text), text.try_cast("double"))
    if dtype == "bigint":
        return to_whole_number(text)
    return to_day(text) if dtype == "date" else text
