"""Date expressions whose results do not depend on the session's time zone or locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    datediff,
    floor,
    inline,
    lit,
    month,
    pmod,
    struct,
    timestamp_add,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    year,
)

GRAINS = ("month", "quarter", "year")

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, _SECONDS_PER_HOUR))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC string, with fractional seconds only if they are non-zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def parse_utc_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp as UTC using ``pattern``, or as ISO 8601 without one; null if invalid."""
    if pattern:
        return try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    candidates = [concat(text, lit(suffix)) for suffix in ("Z", " 00:00:00Z", "")]
    return coalesce(*[candidate.try_cast("timestamp") for candidate in candidates])


def truncate_to_month(date_col: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(date_col, "month")


def extract_year(date_col: Column | str) -> Column:
    """Return the calendar year of a date."""
    return year(date_col).cast("long")


def within_years(date_col: str, start_year: int, end_year: int) -> Column:
    """Check if a date is in an inclusive year range, using a filter that allows data skipping."""
    return col(date_col).between(date(start_year, 1, 1), date(end_year, 12, 31))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count days from ``start`` to ``end``: 0 on the same day, negative if ``end`` is earlier."""
    return datediff(end, start).cast("long")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return extract_year(date_col) * 12 + month(date_col)


def explode_periods(date_col: Column | str, start_alias: str) -> Column:
    """Explode a date into month, quarter and year rows, each with its ``grain`` and start date."""
    periods = [
        struct(lit(grain).alias("grain"), trunc(date_col, grain).alias(start_alias))
        for grain in GRAINS
    ]
    return inline(array(*periods))
