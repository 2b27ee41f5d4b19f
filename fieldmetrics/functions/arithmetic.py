"""Division and rounding.

Warehouse measures are decimals and round ties away from zero (HALF_UP). Observations are doubles and round ties to
even (HALF_EVEN). A null or zero divisor always returns null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    format_string,
    rint,
    try_divide,
    when,
)

SMALL_AMOUNT_LIMIT = 1e10


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(value) < float("inf"), _to_column(value))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(_to_column(numerator).cast("double"), denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage as a double."""
    return ratio(numerator, denominator) * 100


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the unrounded percentage change from ``previous`` to ``current``."""
    return percent(_to_column(current) - _to_column(previous), previous)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int, factor: int = 1
) -> Column:
    """Return ``factor`` times the exact quotient, rounded HALF_UP, for inputs with up to three decimal places.

    High-precision decimal division already rounds, to as few as six places, so rounding again can cross a tie.
    Truncating the quotient at ``scale + 1`` places and rounding once avoids this double-rounding error.
    """
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    is_small = (
        F.abs(numerator.cast("double")) + F.abs(denominator.cast("double"))
        < SMALL_AMOUNT_LIMIT
    )
    scaled_quotient = call_function(
        "div", numerator * Decimal(factor * 10 ** (scale + 1)), denominator
    )
    return (
        when(denominator == 0, None)
        .when(is_small, fast_rounded_ratio(numerator, denominator, scale, factor))
        .otherwise(_round_scaled_integer(scaled_quotient, scale))
    )


def fast_rounded_ratio(
    numerator: Column, denominator: Column, scale: int, factor: int = 1
) -> Column:
    """Compute :func:`rounded_ratio` for a non-zero divisor and amounts below ten billion, which covers any fact row.

    The inputs are divided as integer thousandths, which is several times faster than decimal division.
    """
    scaled_numerator, scaled_denominator = (
        rint(amount * 1000.0).cast("bigint") for amount in (numerator, denominator)
    )
    return _round_scaled_integer(
        call_function(
            "div", scaled_numerator * (factor * 10 ** (scale + 1)), scaled_denominator
        ),
        scale,
    )


def _round_scaled_integer(scaled_value: Column, scale: int) -> Column:
    """Convert an integer with ``scale + 1`` implied decimal places to a decimal rounded to ``scale`` places."""
    return F.round(scaled_value * Decimal(1).scaleb(-scale - 1), scale)


def rounded_percent(
    numerator: Column | str, denominator: Column | str, scale: int = 1
) -> Column:
    """Return the exact percentage, rounded HALF_UP."""
    return rounded_ratio(numerator, denominator, scale, factor=100)


def percent_margin(
    numerator: Column | str, denominator: Column | str, threshold: int
) -> Column:
    """Return a value with the sign of ``100 * numerator / denominator - threshold``, for exact threshold checks."""
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    margin = numerator * 100 - denominator * threshold
    return when(denominator > 0, margin).when(denominator < 0, -margin)


def round_double(value: Column, scale: int) -> Column:
    """Round a double as NumPy does: scale up, round HALF_EVEN and scale back, so 1.015 rounds to 1.01."""
    return rint(value * 10**scale) / 10**scale + 0.0


def round_statistic(value: Column, scale: int) -> Column:
    """Round a standard deviation or correlation to a decimal using HALF_UP.

    Square roots are computed as doubles. Rounding to 15 significant digits and 10 places first restores exact ties.
    """
    denoised = F.round(format_string("%.14e", value).try_cast("double"), 10)
    return F.round(denoised.cast("decimal(28,10)"), scale)


def scaled_integer_sql(column: str) -> str:
    """Build SQL converting a double to integer ten-thousandths; null beyond 4 decimal places or 15 digits.

    Nearly all measurements fit, which lets them skip the slower string conversion.
    """
    scaled = f"rint(`{column}` * 1e4)"
    return f"if(abs(`{column}`) < 1e11 AND {scaled} / 1e4 = `{column}`, bigint({scaled}), NULL)"


def scientific_notation_sql(column: str) -> str:
    """Build SQL formatting a double like ``1.500e+03``, using the fewest of 15, 16 or 17 digits that round-trip."""
    *candidates, full_precision = (
        f"format_string('%.{scale}e', `{column}`)" for scale in (14, 15, 16)
    )
    return f"CASE {' '.join(f'WHEN double({text}) = `{column}` THEN {text}' for text in candidates)} ELSE {full_precision} END"


def exact_sum_sql(column: str) -> str:
    """Build a SQL aggregate summing the shortest decimal representations of doubles into a struct with count ``n``.

    ``whole`` sums the integer parts of values with magnitude 10^6 or more, and ``small`` sums everything else to
    18 decimal places; both are exact. ``rest`` is a double holding the residual beyond 18 places. A magnitude of
    10^38 or more overflows the decimal type and raises an error.
    """
    value = f"`{column}`"
    magnitude = f"abs(`{column}`)"
    decimal_value = f"cast(`{column}` AS decimal(34,18))"
    overflow_error = (
        f"raise_error(concat('{column} is too large to add up exactly: ', {value}))"
    )
    large_value = f"nvl(try_cast({scientific_notation_sql(column)} AS decimal(38,0)), {overflow_error})"
    integer_part = f"CASE WHEN {magnitude} >= 1e16 THEN {large_value} WHEN {magnitude} >= 1e6 THEN bigint({value}) END"
    full_value = f"nvl(try_cast({scaled_integer_sql(column)} * 0.0001 AS decimal(34,18)), {decimal_value})"
    fraction = f"{decimal_value} - cast(bigint({value}) AS decimal(16,0))"
    small_part = f"cast(CASE WHEN {magnitude} < 1e6 THEN {full_value} WHEN {magnitude} < 1e16 THEN {fraction} END AS decimal(26,18))"
    residual = f"if({magnitude} >= 0.1, 0D, {value} - double({decimal_value}))"
    sums = f"nvl(sum({integer_part}), 0) AS whole, nvl(sum({small_part}), 0) AS small, sum({residual}) AS rest"
    return f"struct({sums}, count({value}) AS n)"


def rounded_total_sql(sum_column: str) -> str:
    """Build SQL rounding an :func:`exact_sum_sql` column HALF_EVEN to a whole number; 0 if there are no values."""
    return f"if({sum_column}.n = 0, 0D, {_rounded_quotient_sql(sum_column, '1', 0)})"


def rounded_mean_sql(sum_column: str, scale: int) -> str:
    """Build SQL for the mean of an :func:`exact_sum_sql` column, rounded HALF_EVEN; null if there are no values."""
    return f"if({sum_column}.n = 0, NULL, {_rounded_quotient_sql(sum_column, f'{sum_column}.n', scale)})"


def rounded_total(column: str) -> Column:
    """Aggregate doubles to their exact decimal sum, rounded by :func:`rounded_total_sql`."""
    return _aggregate_exact_sum(column, rounded_total_sql("s"))


def rounded_mean(column: str, scale: int) -> Column:
    """Aggregate doubles to their exact decimal mean, rounded by :func:`rounded_mean_sql`."""
    return _aggregate_exact_sum(column, rounded_mean_sql("s", scale))


def exact_mean(column: str) -> Column:
    """Aggregate doubles to their exact decimal mean. Equal means produce identical doubles, so ties are preserved.

    Division of 38-digit decimals keeps only six places, so the sum is scaled by 10^12 first to keep eighteen.
    """
    mean = f"nvl(double({_sum_as_decimal_sql('s')} * {10**12} / s.n) / 1e12, {_sum_as_double_sql('s')} / s.n) + s.rest / s.n"
    return _aggregate_exact_sum(column, f"if(s.n = 0, NULL, {mean})")


def _aggregate_exact_sum(column: str, result_sql: str) -> Column:
    """Aggregate ``column`` into an exact sum ``s`` and evaluate ``result_sql`` on it.

    The expression is interpreted (no codegen), so a separate aggregation and projection is faster for many groups.
    """
    return expr(f"transform(array({exact_sum_sql(column)}), s -> {result_sql})[0]")


def _sum_as_decimal_sql(sum_column: str) -> str:
    """Build SQL converting an exact sum to a single decimal; null for magnitudes of 10^18 or more."""
    return f"(try_cast({sum_column}.whole AS decimal(18,0)) + {sum_column}.small)"


def _sum_as_double_sql(sum_column: str) -> str:
    """Build SQL for the double fallback when an exact sum overflows the decimal. Doubles that large have no fraction."""
    return f"double({sum_column}.whole + cast(bround({sum_column}.small) AS decimal(19,0)))"


def _rounded_quotient_sql(sum_column: str, divisor: str, scale: int) -> str:
    """Build SQL dividing an exact sum by ``divisor``, rounded HALF_EVEN.

    Ties only occur when the sum has at most ``scale + 1`` decimal places. The sum is therefore rounded to that scale
    and shifted half a unit towards the discarded remainder. With so few digits, floating-point division neither
    creates nor breaks a tie.
    """
    exact_sum = _sum_as_decimal_sql(sum_column)
    multiplier = 10 ** (scale + 1)
    rounded_sum = f"try_cast({exact_sum} AS decimal(15,{scale + 1}))"
    scaled_sum = f"rint(double({rounded_sum}) * {multiplier}) + signum(double({exact_sum} - {rounded_sum}) + {sum_column}.rest) / 2"
    decimal_fallback = (
        f"double(bround({exact_sum} / cast({divisor} AS decimal(13,0)), {scale}))"
    )
    return f"coalesce(rint(({scaled_sum}) / ({divisor} * 10)) / {10**scale} + 0D, {decimal_fallback}, {_sum_as_double_sql(sum_column)} / {divisor})"
