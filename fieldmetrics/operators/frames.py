"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right_aliases = {key: unique_column_name(left, f"_summary_{key}") for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _decimal_scales(df: DataFrame) -> dict[str, int]:
    return {
        field.name: field.dataType.scale
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double, the type that charts and notebooks expect."""
    return df.withColumns(
        {name: df[name].cast("double") for name in _decimal_scales(df)}
    )


def widen_decimals(df: DataFrame) -> DataFrame:
    """Widen decimal columns to precision 38, so stored totals keep the same type across repeated aggregations."""
    return df.withColumns(
        {
            name: df[name].cast(f"decimal(38,{scale})")
            for name, scale in _decimal_scales(df).items()
        }
    )
