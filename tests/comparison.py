"""Helpers for comparing Spark results with reference queries run in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldmetrics.sources.schemas import TABLES
from fieldmetrics.sources.tables import table_path


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in TABLES.values():
            connection.read_parquet(table_path(folder, table)).create_view(table.name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, folder: str, query: str) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared with a rounding tolerance."""
    actual = _normalize_table(result.toArrow())
    expected = _normalize_table(run_sql(folder, query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            is_close = np.isclose(
                left.fill_null(0).to_numpy(),
                right.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-8,
            )
            is_equal = is_close & (
                left.is_null().to_numpy() == right.is_null().to_numpy()
            )
        else:
            is_equal = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())],
                dtype=bool,
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not mismatches.size, (
            f"{field.name} differs in {mismatches.size} rows: "
            f"{actual.take(mismatches[:2]).to_pylist()} should be {expected.take(mismatches[:2]).to_pylist()}"
        )


def _normalize_table(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
