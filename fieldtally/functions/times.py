"""Parsing and conversion of device timestamps, always in UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
_SECONDS_PER_DAY = 86_400

# Spark's parsers accept far more formats than devices produce, so validate against these patterns first.
_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d:\d\d)"
_MONTH_NAME_DATE_PATTERN = rf"[A-Z][a-z][a-z] \d\d?, {_YEAR}( \d\d?:\d\d:\d\d [AP]M)?"


def as_time(text: Column | str, allow_month_form: Column | bool = True) -> Column:
    """Parse a timestamp in ISO or month-name format, returning null for anything else.

    ISO examples: `2026-03-05`, `2026-03-05 13:02:03`, `2026-03-05T13:02:03.5+01:00`.
    Month-name examples: `Mar 5, 2026`, `Mar 5, 2026 1:02:03 PM`.
    """
    trimmed = F.trim(text)
    month_name_ts = F.try_to_timestamp(
        F.concat(trimmed, F.lit("Z")), F.lit("MMM d, yyyy[ h:mm:ss a]X")
    )
    iso_suffix = (
        F.when(_matches_pattern(text, _ISO_DAY), "T00:00:00Z")
        .when(_matches_pattern(text, _ISO_DAY + _ISO_TIME + _ISO_ZONE), "")
        .when(_matches_pattern(text, _ISO_DAY + _ISO_TIME), "Z")
    )
    iso_ts = F.concat(trimmed, iso_suffix).try_cast("timestamp")
    return F.when(
        _matches_pattern(text, _MONTH_NAME_DATE_PATTERN) & allow_month_form,
        month_name_ts,
    ).otherwise(iso_ts)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY))


def midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`, which may be negative."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return F.lit(to_utc(dt))


def to_utc_date(dt: datetime) -> date:
    """Return the UTC date of a datetime."""
    return to_utc(dt).date()


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"^ *{pattern} *\z"))
