"""Quality checks on existing data: referential integrity, uniqueness, missing values and period reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    when,
)

from fieldmetrics.functions.arithmetic import percent, percent_change
from fieldmetrics.operators.constraints import check_rows, repeated_keys
from fieldmetrics.operators.frames import union_all
from fieldmetrics.session import materialise
from fieldmetrics.sources.schemas import (
    DIMENSION_BY_KEY,
    FACT_INPUTS,
    FACT_YIELD,
    PERIOD_TYPES,
    TABLES,
)
from fieldmetrics.sources.tables import literal_table
from fieldmetrics.sources.warehouse import Warehouse

# Integer columns that are measures rather than keys.
INTEGER_MEASURES = ("area_planted_ha",)


def rule_violations(
    warehouse: Warehouse, inboxes: Mapping[str, DataFrame]
) -> DataFrame:
    """Count pending submissions that violate each column rule, with the lowest submission ID as an example.

    ``inboxes`` maps each warehouse table name to its pending submissions.
    """

    def find_violations(name: str, inbox: DataFrame) -> DataFrame:
        checked = materialise(
            check_rows(inbox, TABLES[name], warehouse).select(
                "submission_id", "broken_rules"
            )
        )
        return checked.select(
            lit(name).alias("table_name"), "submission_id", inline("broken_rules")
        )

    return (
        union_all(find_violations(*item) for item in inboxes.items())
        .groupBy("table_name", "column_name", "broken_rule")
        .agg(
            count_distinct("submission_id").alias("n_submissions"),
            F.min("submission_id").alias("example_id"),
        )
    )


def orphan_references(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null and orphaned values for each foreign key in ``tables``, and report the most frequent orphan.

    Submissions are deduplicated by ``submission_id``. Rows are pre-aggregated by key value before the dimension join.
    """
    checks = [
        (name, key)
        for name, df in tables.items()
        for key in DIMENSION_BY_KEY
        if key in df.columns
    ]

    def unpivot_keys(name: str, df: DataFrame) -> DataFrame:
        keys = [key for table, key in checks if table == name]
        if "submission_id" in df.columns:
            df = df.select("submission_id", *keys).dropDuplicates(["submission_id"])
        return df.unpivot([lit(name).alias("table_name")], keys, "column_name", "value")

    counts = (
        union_all(unpivot_keys(*item) for item in tables.items())
        .groupBy("table_name", "column_name", "value")
        .count()
    )
    dimension_keys = union_all(
        warehouse.table(DIMENSION_BY_KEY[key]).selectExpr(
            f"'{key}' AS column_name", f"{key} AS value", "true AS is_known"
        )
        for key in dict.fromkeys(key for _, key in checks)
    )
    orphan_filter = "FILTER (WHERE value IS NOT NULL AND is_known IS NULL)"
    key_stats = (
        counts.join(dimension_keys, ["column_name", "value"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(count) AS n_checked"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS n_null"),
            expr(f"sum(count) {orphan_filter} AS n_orphans"),
            expr(f"count(*) {orphan_filter} AS n_orphan_values"),
            expr(f"min_by(value, struct(-count, value)) {orphan_filter} AS top_orphan"),
        )
    )
    table_names, column_names = zip(*checks)
    all_checks = literal_table(
        key_stats.sparkSession, table_name=table_names, column_name=column_names
    )
    report = all_checks.join(key_stats, all_checks.columns, "left")
    return report.fillna(0, ["n_checked", "n_null", "n_orphans", "n_orphan_values"])


def unique_key_violations(warehouse: Warehouse, farm_inbox: DataFrame) -> DataFrame:
    """Find farm codes that would conflict on load, duplicate names that reports would merge and duplicate fact keys."""
    registrations = (
        farm_inbox.select("submission_id", "farm_code").distinct().drop("submission_id")
    )
    checks = {
        "farm_code": (
            warehouse.farms.select("farm_code").unionByName(registrations),
            ["farm_code"],
        ),
        "farm_name": (warehouse.farms, ["farm_name"]),
        "crop_name": (warehouse.table("dim_crop"), ["crop_name"]),
        "yield_grain": (
            warehouse.table("fact_yield"),
            [*FACT_YIELD.references, "period_type"],
        ),
        "input_grain": (warehouse.table("fact_inputs"), FACT_INPUTS.references),
    }
    return union_all(
        repeated_keys(df, keys).select(
            lit(name).alias("check_name"),
            concat_ws("|", *keys).alias("key_value"),
            "n_rows",
        )
        for name, (df, keys) in checks.items()
    )


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and NaNs per column. For measures, also report zero and negative counts and the finite range."""

    def build_profile_sql(name: str, dtype: str) -> str:
        value = f"`{name}`"
        non_nan = f"nanvl({value}, NULL)" if dtype == "double" else value
        finite = (
            f"if(abs({value}) < double('inf'), {value}, NULL)"
            if dtype == "double"
            else value
        )
        stats = ["bigint(NULL)", "bigint(NULL)", "NULL", "NULL"]
        if dtype == "double" or dtype.startswith("decimal") or name in INTEGER_MEASURES:
            stats = [
                f"count_if({value} = 0)",
                f"count_if({value} < 0)",
                f"min({finite})",
                f"max({finite})",
            ]
        zeros, negatives, minimum, maximum = stats
        return (
            f"struct('{name}' AS column_name, count(*) AS n_rows, count(*) - count({non_nan}) AS n_missing, "
            f"{zeros} AS n_zero, {negatives} AS n_negative, double({minimum}) AS lowest, double({maximum}) AS highest)"
        )

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        profiles = df.selectExpr(
            f"array({', '.join(build_profile_sql(*column) for column in df.dtypes)}) AS columns"
        )
        return profiles.select(lit(name).alias("table_name"), inline("columns"))

    return union_all(profile_table(*item) for item in tables.items()).select(
        "table_name",
        "column_name",
        "n_rows",
        "n_missing",
        percent("n_missing", "n_rows").alias("missing_pct"),
        "n_zero",
        "n_negative",
        col("lowest").alias("min_value"),
        col("highest").alias("max_value"),
    )


def period_reconciliation(warehouse: Warehouse) -> DataFrame:
    """Reconcile each month's daily and weekly totals with its monthly report. All three describe the same harvest."""
    period_filters = {
        period_type.lower(): col("period_type") == period_type
        for period_type in PERIOD_TYPES
    }
    monthly_totals = warehouse.totals(
        warehouse.reports(None),
        ["farm_code", "crop_code", "month_start"],
        **{
            f"n_{name}": count_if(condition)
            for name, condition in period_filters.items()
        },
        **{
            f"{name}_mt": F.sum(when(condition, col("yield_mt")))
            for name, condition in period_filters.items()
        },
    )
    differences = {
        f"{name}_diff_pct": percent_change(f"{name}_mt", "monthly_mt")
        for name in ("daily", "weekly")
    }
    return monthly_totals.filter("n_daily + n_weekly > 0").withColumns(differences)
