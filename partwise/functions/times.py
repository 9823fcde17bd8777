"""Expressions for date strings and epoch-second timestamps, always interpreted as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_add,
    weekday,
    when,
)

HOUR = 3600
DAY = 24 * HOUR

# The first second of the year 0001 and the last of 9999.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_valid_event_time(seconds: Column) -> Column:
    """Check whether an event timestamp is in range; producers also send 0, -1 and milliseconds."""
    return seconds.between(1, MAX_EPOCH_SECOND)


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Truncate epoch seconds to the start of a fixed-length period, such as an hour or day."""
    return seconds - pmod(seconds, lit(period_seconds))


def utc_date(seconds: Column) -> Column:
    """Return the UTC date of an event timestamp, or null if the timestamp is invalid."""
    return when(
        is_valid_event_time(seconds),
        date_from_unix_date(floor(seconds / DAY).cast("int")),
    )


def utc_text(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``; return null outside years 0001 to 9999."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    in_range = seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    return timestamp_add("SECOND", when(in_range, seconds), epoch).cast("string")


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null if the format or date is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day, returning null if the date is invalid."""
    return parse_iso_date(format_string("%04d-%02d-%02d", year, month, day))
