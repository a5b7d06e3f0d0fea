"""Column expressions for wall-clock timestamps (``TIMESTAMP_NTZ``).

Transaction timestamps have no time zone. ``date_trunc``, ``date_format`` and ``unix_timestamp`` all
convert through the session time zone, which shifts times that fall in a daylight saving gap. These
expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, floor, format_string, month, year

SECONDS_PER_DAY = 24 * 3600
MICROS_PER_SECOND = 1_000_000

_DAYS_BEFORE_1970 = 719_162


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_seconds(ts: Column) -> Column:
    """Return seconds since the Unix epoch, floored. Counting from year 1 makes the truncating cast act as a floor."""
    return (ts - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    ) - _DAYS_BEFORE_1970 * SECONDS_PER_DAY


def epoch_micros(ts: Column) -> Column:
    return ((ts - _epoch()).cast("decimal(19, 6)") * MICROS_PER_SECOND).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    return _epoch() + micros * expr("INTERVAL '0.000001' SECOND")


def period_number(unix_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a Unix timestamp, counted from the epoch."""
    return floor(unix_seconds / period_seconds)


def day_number(unix_seconds: Column) -> Column:
    return period_number(unix_seconds, SECONDS_PER_DAY)


def truncate_to_hour(ts: Column) -> Column:
    return from_epoch_micros(
        period_number(epoch_seconds(ts), 3600) * (3600 * MICROS_PER_SECOND)
    )


def month_number(ts: Column) -> Column:
    """Return months since year 0, a cheap grouping key in which consecutive months differ by 1."""
    return year(ts) * 12 + month(ts) - 1


def format_month(month_index: Column) -> Column:
    """Format a ``month_number`` as yyyy-MM."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in whole years, negative if ``as_of_date`` is before ``birth_date``."""

    def to_yyyymmdd(date: Column) -> Column:
        return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)

    return floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000)
