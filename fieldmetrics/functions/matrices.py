"""Operations on small matrices stored as nested arrays, for solving per-group least squares in column expressions.

A *moments* value is a struct of the row count ``n``, the column ``means`` and their ``scatter`` matrix of centred
sums of products. By convention the features come first and the label last.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    expr,
    from_json,
    lit,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from fieldmetrics.functions.statistics import co_moment_sql, stable_mean_sql

# A feature is collinear if the preceding features leave at most this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def array_literal(values: Iterable, element_type: str = "double") -> Column:
    """Build a large array literal that is sent to the JVM in one call and parsed once, during plan optimization."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def moments(columns: Sequence[str]) -> Column:
    """Aggregate ``columns`` into a moments struct. In each row, they must be either all null or all non-null."""
    means = _array_sql(stable_mean_sql(column) for column in columns)
    scatter = _array_sql(
        _array_sql(co_moment_sql(x, y) for y in columns) for x in columns
    )
    return expr(
        f"struct(count(`{columns[0]}`) AS n, {means} AS means, {scatter} AS scatter)"
    )


def matrix_sum(column: str, size: int) -> Column:
    """Aggregate square matrices to their element-wise sum."""
    return expr(
        _array_sql(
            _array_sql(f"sum({column}[{i}][{j}])" for j in range(size))
            for i in range(size)
        )
    )


def outer(vector: Column, weight: Column) -> Column:
    """Return the outer product of a vector with itself, scaled by ``weight``."""
    return transform(vector, lambda a: transform(vector, lambda b: weight * a * b))


def pooled_moments(partial_moments: Column, size: int) -> Column:
    """Merge an array of partial moments into the moments of the combined rows."""

    def add_matrices(left: Column, right: Column) -> Column:
        return zip_with(left, right, lambda a, b: zip_with(a, b, lambda x, y: x + y))

    def merge_moments(acc: Column, partial: Column) -> Column:
        weight = partial["n"] / (acc["n"] + partial["n"])
        mean_deltas = zip_with(
            partial["means"], acc["means"], lambda new, old: new - old
        )
        return struct(
            (acc["n"] + partial["n"]).alias("n"),
            zip_with(
                acc["means"], mean_deltas, lambda mean, delta: mean + delta * weight
            ).alias("means"),
            add_matrices(
                add_matrices(acc["scatter"], partial["scatter"]),
                outer(mean_deltas, acc["n"] * weight),
            ).alias("scatter"),
        )

    zeros = f"array_repeat(0D, {size})"
    empty_moments = expr(
        f"named_struct('n', 0L, 'means', {zeros}, 'scatter', array_repeat({zeros}, {size}))"
    )
    return aggregate(partial_moments, empty_moments, merge_moments)


def row_reduce(scatter: Column, num_features: int) -> Column:
    """Solve the normal equations of a scatter matrix by Gauss-Jordan elimination.

    The last column of the result holds one coefficient per feature, followed by the residual sum of squares.
    A feature's diagonal entry is 1, or 0 if it is collinear with preceding features. In that case its coefficient
    is 0 and its column expresses it as a linear combination of those features.
    """

    def eliminate_column(matrix: Column, k: Column) -> Column:
        pivot = matrix[k][k]
        is_independent = pivot > scatter[k][k] * COLLINEARITY_TOLERANCE
        pivot_row = transform(
            matrix[k], lambda entry: when(is_independent, entry / pivot).otherwise(0.0)
        )

        def reduce_row(row: Column, i: Column) -> Column:
            return when(i == k, pivot_row).otherwise(
                zip_with(
                    row,
                    pivot_row,
                    lambda entry, pivot_entry: entry - row[k] * pivot_entry,
                )
            )

        return transform(matrix, reduce_row)

    return aggregate(sequence(lit(0), lit(num_features - 1)), scatter, eliminate_column)
