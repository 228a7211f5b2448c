"""Calendar attributes of a date or timestamp, as uppercase English strings.

Attributes are built from date fields because ``date_format`` would convert a ``timestamp_ntz``
through the session time zone, shifting times that fall in a gap such as a DST transition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month and weekday names, starting from January and Sunday.
MONTHS = (
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
)
WEEKDAYS = ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")

MONTH_NAME_WIDTH = max(map(len, MONTHS))

FULL_DATE = "full_date_arabic"


def full_date_arabic(time: Column) -> Column:
    """Format the date as ``DD/MM/YYYY``, the natural key of the date dimension."""
    return F.concat(
        _day_of_month(time), F.lit("/"), month_num(time), F.lit("/"), year_text(time)
    )


def day_short(time: Column) -> Column:
    """Return the three-letter weekday abbreviation, such as ``SUN``."""
    return _name(WEEKDAYS, F.dayofweek(time), 3)


def month_num(time: Column) -> Column:
    """Return the two-digit month number."""
    return F.lpad(F.month(time).cast("string"), 2, "0")


def month_name(time: Column) -> Column:
    """Return the month name, right-padded with spaces to the length of the longest name."""
    return _name(MONTHS, F.month(time), MONTH_NAME_WIDTH)


def month_short(time: Column) -> Column:
    """Return the three-letter month abbreviation, such as ``MAR``."""
    return _name(MONTHS, F.month(time), 3)


def year_text(time: Column) -> Column:
    """Return the four-digit year."""
    return F.lpad(F.year(time).cast("string"), 4, "0")


def day_of_week(time: Column) -> Column:
    """Return the weekday as one digit, from 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(time).cast("string")


def format_short_date(time: Column) -> Column:
    """Format a date for storage in a text column, such as ``05-MAY-24``."""
    year = F.substring(year_text(time), 3, 2)
    return F.concat(
        _day_of_month(time), F.lit("-"), month_short(time), F.lit("-"), year
    )


def parse_full_date(text: Column) -> Column:
    """Parse a strict ``DD/MM/YYYY`` string as a date, returning null for invalid input."""
    is_well_formed = text.rlike(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z")
    iso_date = F.array_join(F.reverse(F.split(text, "/")), "-")
    return F.when(is_well_formed, iso_date.try_cast("date"))


# The date dimension's columns in table order: name, width in bytes, and expression.
CALENDAR_ATTRIBUTES = (
    (FULL_DATE, 10, full_date_arabic),
    ("day_short", 3, day_short),
    ("month_num", 2, month_num),
    ("month_name", MONTH_NAME_WIDTH, month_name),
    ("month_short", 3, month_short),
    ("year", 4, year_text),
    ("day_of_week", 1, day_of_week),
)


def calendar_columns(time: Column) -> list[Column]:
    """Return all date dimension attributes as aliased columns, in table order."""
    return [attribute(time).alias(name) for name, _, attribute in CALENDAR_ATTRIBUTES]


def _name(names: Sequence[str], index: Column, width: int) -> Column:
    """Look up a name by its 1-based index, truncated or padded to ``width``."""
    fixed_width_names = "".join(name[:width].ljust(width) for name in names)
    return F.substring(F.lit(fixed_width_names), (index - 1) * width + 1, width)


def _day_of_month(time: Column) -> Column:
    return F.lpad(F.dayofmonth(time).cast("string"), 2, "0")
