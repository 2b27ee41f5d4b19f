"""Tests for rounding, statuses, bands, dates and p-values."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fieldmetrics.functions import arithmetic, dates, measures, statistics
from fieldmetrics.sources.tables import date_dimension, literal_table, month_spine
from tests.support import values

HUNDREDTHS = st.integers(-(10**13), 10**13)


def make_decimal_array(numbers) -> pa.Array:
    return pa.array(
        [Decimal(number).scaleb(-2) for number in numbers], pa.decimal128(38, 2)
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    pairs=st.lists(st.tuples(HUNDREDTHS, HUNDREDTHS), max_size=100),
    places=st.integers(0, 4),
)
def test_rounded_ratio_is_exact(spark, pairs, places):
    tie_divisor = 2 * 10**places
    pairs = [
        *pairs,
        (1, tie_divisor),
        (-1, tie_divisor),
        (1, -tie_divisor),
        (10**9 - 1, 10**9 * tie_divisor),
        (5, 0),
    ]
    pairs += [
        (10**20, 10**20 * tie_divisor),
        (10**20 - 1, 10**20 * tie_divisor),
        (10**20, 0),
    ]
    df = literal_table(
        spark,
        a=make_decimal_array(a for a, _ in pairs),
        b=make_decimal_array(b for _, b in pairs),
    )
    for (a, b), (actual,) in zip(
        pairs, df.select(arithmetic.rounded_ratio("a", "b", places)).collect()
    ):
        if b == 0:
            assert actual is None
        else:
            scaled_ratio = math.floor(abs(Fraction(a, b)) * 10**places + Fraction(1, 2))
            assert actual == Fraction(
                scaled_ratio if a * b > 0 else -scaled_ratio, 10**places
            )


def test_decimal_and_double_rounding_differ(spark):
    rounded_df = spark.range(1).select(
        arithmetic.rounded_ratio(lit(Decimal("1.015")), lit(1), 2).alias("decimal"),
        arithmetic.round_double(lit(1.015), 2).alias("double"),
        arithmetic.round_double(lit(-0.01), 1).cast("string").alias("zero"),
    )
    assert values(rounded_df) == [(1.02, 1.01, "0.0")]


@pytest.mark.parametrize(
    ("numbers", "total", "mean"),
    [
        ([0.1] * 25, 2.0, 0.1),
        ([0.1, 0.2], 0.0, 0.2),
        ([0.2, 0.3], 0.0, 0.2),
        ([0.2, 0.30000000000000004], 1.0, 0.3),
        ([-0.7, -0.8], -2.0, -0.8),
        ([1e30, 3e30], 4e30, 2e30),
        ([1e20, 3.0, -1e20], 3.0, 1.0),
        ([9e19, 9e19, 0.5, -9e19, -9e19, 1.0], 2.0, 0.2),
        ([9e19, 9e19, 9e19], 2.7e20, 9e19),
        ([2e16, -1e16, -1e16, 3.0], 3.0, 0.8),
        ([2e23, -1e23, -1e23, 2.5], 2.0, 0.6),
        ([1.1e37, -1e37, -1e36, 7e15, -6999999999999999.0], 1.0, 0.2),
        ([1000000.1, -999999.6], 0.0, 0.2),
        ([9e17, 9e17, 9e17], 2.7e18, 9e17),
        ([0.5, 1e-30], 1.0, 0.3),
        ([123456789.25, 123456789.25], 246913578.0, 123456789.2),
        ([None], 0.0, None),
    ],
)
def test_doubles_aggregate_by_decimal_representation(spark, numbers, total, mean):
    df = literal_table(spark, x=pa.array(numbers, pa.float64()))
    result_df = df.agg(
        arithmetic.rounded_total("x").alias("total"),
        arithmetic.rounded_mean("x", 1).alias("mean"),
    )
    np.testing.assert_allclose(
        np.array(values(result_df), float), np.array([(total, mean)], float), rtol=1e-15
    )


def test_sums_and_means_of_mixed_magnitudes_match_exact_fractions(spark):
    rng = random.Random(1)

    def make_random_double() -> float:
        mantissa = rng.randrange(-(10 ** rng.randint(1, 15)), 10 ** rng.randint(1, 15))
        return float(f"{mantissa}e{rng.randint(-9, 18)}")

    def make_cancelling_values() -> list[float]:
        mantissa = rng.randrange(10**6)
        exponent = rng.randint(0, 28)
        return [
            float(f"{3 * mantissa}e{exponent}"),
            *[float(f"{-mantissa}e{exponent}")] * 3,
            rng.randrange(1_000) / 20,
        ]

    groups = [
        [make_random_double() for _ in range(rng.randint(0, 3))]
        + make_cancelling_values()
        for _ in range(2_000)
    ]
    df = literal_table(
        spark,
        key=[key for key, group in enumerate(groups) for _ in group],
        x=sum(groups, []),
    )
    results = (
        df.groupBy("key")
        .agg(arithmetic.rounded_total("x"), arithmetic.rounded_mean("x", 2))
        .collect()
    )
    for key, total, mean in results:
        exact_sum = sum(Fraction(repr(x)) for x in groups[key])
        assert total == float(round(exact_sum))
        assert mean == pytest.approx(
            float(round(exact_sum / len(groups[key]), 2)), rel=3e-16, abs=0
        )


def test_rounded_total_raises_on_decimal_overflow(spark):
    with pytest.raises(SparkRuntimeException, match="x is too large"):
        literal_table(spark, x=[1e38, 1.0]).agg(arithmetic.rounded_total("x")).collect()


def test_rainfall_bands_include_upper_bound(spark):
    rainfall_df = literal_table(
        spark, mm=[0.0, 60.0, 60.1, 350.0, 351.0, math.nan, None]
    ).repartition(1)
    labels_df = rainfall_df.select(
        measures.band_label(measures.band_number(col("mm"))).alias("band")
    )
    assert values(labels_df) == [None, "<60mm", "60-90", "200+", None, None, None]


def test_plan_bands_use_unrounded_ratio(spark):
    usage_df = literal_table(
        spark,
        actual=[7999, 8000, 9000, 10000, 10001, -9500, 1],
        plan=[10000] * 5 + [-10000, 0],
    )
    bands = values(usage_df.select(measures.plan_band("actual", "plan").alias("band")))
    assert bands == ["short", "low", "on_plan", "on_plan", "over", "on_plan", None]


def test_date_dimension_and_month_spine(spark):
    dim_date_df = date_dimension(spark)
    assert dim_date_df.count() == 1826
    expected_row = (
        20230101,
        date(2023, 1, 1),
        2023,
        1,
        "Q1 2023",
        1,
        "January  ",
        52,
        0,
        True,
    )
    assert values(dim_date_df.filter("date_id = 20230101")) == [expected_row]
    assert values(month_spine(spark, date(2024, 12, 31), 2)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]


def test_parse_quarter_bounds():
    assert dates.parse_quarter_bounds("Q4 2024") == (
        date(2024, 10, 1),
        date(2024, 12, 31),
    )
    with pytest.raises(ValueError, match="Q1 2025"):
        dates.parse_quarter_bounds("2024-Q4")


@pytest.mark.parametrize(
    ("r", "n", "p"),
    [
        (0.6, 3, 1 - 2 * math.asin(0.6) / math.pi),
        (-0.6, 4, 0.4),
        (0.3, 6, 1 - 1.5 * 0.3 + 0.5 * 0.3**3),
        (1e-7, 3, 1 - 2 * math.asin(1e-7) / math.pi),
        (0.0, 50, 1.0),
        (1.0, 5, 0.0),
        (0.5, 2, None),
        (2e-5, 10**10, math.erfc(2 / math.sqrt(2))),
        (1e-6, 10**12, math.erfc(1 / math.sqrt(2))),
    ],
)
def test_p_values_match_closed_forms(spark, r, n, p):
    result_df = literal_table(spark, r=[r], n=[n]).select(
        statistics.correlation_p_value(col("r"), col("n")).alias("p")
    )
    assert values(result_df) == [pytest.approx(p, abs=1e-9)]


def test_p_values_change_smoothly_with_sample_size(spark):
    df = literal_table(spark, r=[0.005] * 3, n=[99_999, 100_000, 100_001])
    p_below, p_at, p_above = values(
        df.select(statistics.correlation_p_value(col("r"), col("n")).alias("p"))
    )
    assert p_above - p_at == pytest.approx(p_at - p_below, abs=1e-10)


def test_centred_sum_is_numerically_stable_with_large_mean(spark):
    df = literal_table(
        spark, x=make_decimal_array([9_999_999_901, 9_999_999_902, 9_999_999_903])
    )
    sums_df = df.agg(
        statistics.centred_sum(
            count("x"), F.sum("x"), F.sum("x"), expr("sum(x * x)")
        ).alias("sxx")
    )
    assert values(sums_df) == [pytest.approx(0.0002, rel=1e-12)]
