"""Exact single-pass means and standard deviations of doubles of any magnitude, using their decimal representation.

A double's shortest decimal representation is an integer significand of up to 17 digits times a power of ten. Spark sums
the significands and their squares per exponent. Doubles span fewer than 700 exponents, so a group of any size reduces
to at most that many rows of sums. Only those are collected to the driver and combined as fractions.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import floor, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from fieldmetrics.functions.arithmetic import (
    scientific_notation_sql,
    scaled_integer_sql,
)

# Significands are split into high and low parts in this base before squaring, so no product overflows a long.
DIGIT_SPLIT_BASE = 10**9
_HIGH = f"(digits div {DIGIT_SPLIT_BASE})"
_LOW = f"(digits % {DIGIT_SPLIT_BASE})"
_DIGIT_SUM_TERMS = {
    "digits": "digits",
    "highs": f"{_HIGH} * {_HIGH}",
    "mixed": f"{_HIGH} * {_LOW}",
    "lows": f"{_LOW} * {_LOW}",
}


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of a sample."""

    n: int = 0
    total: Fraction = Fraction()
    squares: Fraction = Fraction()

    @property
    def mean(self) -> Fraction:
        """The exact mean. Requires at least one value."""
        return self.total / self.n

    def rounded_mean(self, scale: int) -> float | None:
        """Return the mean rounded half to even at ``scale`` decimal places, or None if there are no values."""
        return _as_double(round(self.mean * 10**scale), scale) if self.n else None

    def rounded_deviation(self, scale: int) -> float | None:
        """Return the sample standard deviation rounded half to even, or None if there are fewer than two values.

        The variance is compared with the squared midpoint to avoid rounding error from a square root.
        """
        if self.n < 2:
            return None
        variance = (self.squares - self.total * self.mean) / (self.n - 1) * 100**scale
        floor_root = isqrt(floor(variance))
        midpoint_sq = (floor_root + Fraction(1, 2)) ** 2
        return _as_double(
            floor_root
            + (variance > midpoint_sq or variance == midpoint_sq and floor_root % 2),
            scale,
        )


def _as_double(unscaled_value: int, scale: int) -> float:
    return float(f"{unscaled_value}e-{scale}")


def exact_moments(df: DataFrame, key: str, column: str) -> dict[object, Moments]:
    """Compute the moments of a finite ``column`` grouped by ``key``, which must have low cardinality. Skips nulls."""
    return _moments_from_digit_sums(
        with_decimal_parts(df.dropna(subset=[key, column]), column)
        .groupBy(key, "power")
        .agg(*digit_sum_aggregates())
    )


def with_decimal_parts(df: DataFrame, column: str) -> DataFrame:
    """Add the decimal significand (``digits``) and exponent (``power``) of a finite ``column``.

    ``digits`` is null for null input.
    """
    split_sql = f"if(short IS NULL AND `{column}` IS NOT NULL, split({scientific_notation_sql(column)}, '[.e]'), NULL)"
    parsed = df.withColumn("short", expr(scaled_integer_sql(column))).withColumn(
        "text", expr(split_sql)
    )
    significand = "nvl(short, bigint(concat(text[0], text[1])))"
    exponent = "nvl(int(text[2]) - length(text[1]), -4)"
    return parsed.withColumns(
        {"digits": expr(significand), "power": expr(exponent)}
    ).drop("short", "text")


def digit_sum_aggregates() -> list[Column]:
    """Build the count and sum aggregates for :func:`with_decimal_parts` output grouped by ``power``."""
    sums = (
        expr(f"sum(cast({term} AS decimal(28))) AS {name}")
        for name, term in _DIGIT_SUM_TERMS.items()
    )
    return [count("digits").alias("n_written"), *sums]


def merge_group_moments(group_sums: DataFrame, key: str) -> dict[object, Moments]:
    """Roll up :func:`digit_sum_aggregates` results into moments by a low-cardinality ``key``, including null keys."""
    return _moments_from_digit_sums(
        group_sums.filter("n_written > 0")
        .groupBy(key, "power")
        .sum("n_written", *_DIGIT_SUM_TERMS)
    )


def _moments_from_digit_sums(sums: DataFrame) -> dict[object, Moments]:
    moments_by_key: dict[object, Moments] = {}
    for key, exponent, n, *digit_sums in sums.collect():
        total, high_squares, cross_terms, low_squares = map(int, digit_sums)
        multiplier = Fraction(10) ** exponent
        acc = moments_by_key.get(key, Moments())
        squares = (
            high_squares * DIGIT_SPLIT_BASE**2
            + 2 * cross_terms * DIGIT_SPLIT_BASE
            + low_squares
        )
        moments_by_key[key] = Moments(
            acc.n + n,
            acc.total + total * multiplier,
            acc.squares + squares * multiplier**2,
        )
    return moments_by_key
