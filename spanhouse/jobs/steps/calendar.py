"""Derive each date dimension attribute from the work date of every time entry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.functions import calendar
from spanhouse.jobs.staffing import read


def work_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time entry's date formatted as ``DD/MM/YYYY``."""
    return _select_calendar_attribute(spark, data_dir, calendar.full_date_arabic)


def work_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time entry's three-letter weekday abbreviation."""
    return _select_calendar_attribute(spark, data_dir, calendar.day_short)


def work_month_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time entry's two-digit month number."""
    return _select_calendar_attribute(spark, data_dir, calendar.month_num)


def work_month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time entry's padded month name."""
    return _select_calendar_attribute(spark, data_dir, calendar.month_name)


def work_short_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time entry's three-letter month abbreviation."""
    return _select_calendar_attribute(spark, data_dir, calendar.month_short)


def work_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time entry's four-digit year."""
    return _select_calendar_attribute(spark, data_dir, calendar.year_text)


def work_weekday_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time entry's day-of-week number, where Sunday is 1."""
    return _select_calendar_attribute(spark, data_dir, calendar.day_of_week)


def _select_calendar_attribute(
    spark: SparkSession, data_dir: str, attribute_fn: Callable[[Column], Column]
) -> DataFrame:
    entries = read(spark, data_dir, "time_entries")
    return entries.select(
        "entry_id", attribute_fn(F.col("worked_at")).alias(attribute_fn.__name__)
    )
