"""Arithmetic on ``timestamp_ntz`` values, where every day has 24 hours in any session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the machine's time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_day(day: date) -> Column:
    """Build a date literal without time zone conversion, like ``timestamp_ntz_literal``."""
    return F.lit(day.isoformat()).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("long")


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01."""
    return seconds_between(timestamp_ntz_literal(datetime.min), timestamp)


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, without losing precision."""
    elapsed = timestamp.cast("timestamp_ntz") - timestamp_ntz_literal(datetime.min)
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")
