"""Date keys, period labels and UTC time helpers, all independent of the session time zone."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    quarter,
    rpad,
    timestamp_seconds,
    unix_seconds,
)


def date_key(day: Column | str) -> Column:
    """Return the integer date key in yyyyMMdd format."""
    return date_format(day, "yyyyMMdd").cast("int")


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label, such as ``Q1 2025``."""
    return concat(lit("Q"), quarter(day), lit(" "), F.year(day))


def month_label(day: Column | str) -> Column:
    """Format a date as a month label, such as ``Jan 2025``."""
    return date_format(day, "MMM yyyy")


def month_name(month: Column | str) -> Column:
    """Return the English name of month 1 to 12, right-padded with spaces to nine characters."""
    return rpad(date_format(make_date(lit(2000), month, lit(1)), "MMMM"), 9, " ")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index in which consecutive months differ by one, even across year boundaries."""
    return F.year(day) * 12 + F.month(day)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)


def resolve_utc_time(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` to UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def key_of(day: date) -> int:
    """Return the integer yyyyMMdd date key for a Python date."""
    return day.year * 10_000 + day.month * 100 + day.day


def shift_month(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def quarter_bounds(day: date) -> tuple[date, date]:
    """Return the first and last day of the quarter containing ``day``."""
    quarter_start = shift_month(day, -((day.month - 1) % 3))
    return quarter_start, shift_month(quarter_start, 3) - timedelta(days=1)


def parse_quarter_bounds(label: str) -> tuple[date, date]:
    """Parse a label such as ``Q1 2025`` into the first and last day of that quarter."""
    match = re.fullmatch(r"Q([1-4]) ([0-9]{4})", label)
    if not match:
        raise ValueError(f"A quarter is written like 'Q1 2025', not {label!r}.")
    return quarter_bounds(date(int(match[2]), 3 * int(match[1]), 1))
