"""Conversions between string, numeric and temporal types. Failed conversions return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from spanhouse.functions.calendar import format_short_date
from spanhouse.layout import is_float, is_text, is_time

# An optional sign, ASCII digits and at most one point. Spark's cast also accepts non-ASCII digits.
PLAIN_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]++)?"

# Floats are formatted with at most ten decimal places.
FLOAT_DECIMAL_TYPE = DecimalType(38, 10)

# Smaller magnitudes round to zero at every supported scale.
ZERO_THRESHOLD = 1e-40


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, which is how the warehouse stores them."""
    return F.nullif(text, F.lit(""))


def is_number(text: Column, exponent: bool = True) -> Column:
    """Check whether a string is numeric, ignoring leading and trailing spaces."""
    return text.rlike(
        rf"\A *{PLAIN_NUMBER_PATTERN}{EXPONENT_PATTERN if exponent else ''} *\z"
    )


def to_number(
    value: Column, source_type: DataType, precision: int, scale: int = 0
) -> Column:
    """Cast a number or numeric string to a decimal, rounding half away from zero."""
    target_type = DecimalType(precision, scale)
    if not is_text(source_type):
        return value.try_cast(target_type)
    # The decimal parser rejects zeros such as 0e99 and 1e-9999999999; the float parser does not.
    rounds_to_zero = F.abs(value.try_cast("double")) < ZERO_THRESHOLD
    normalized = F.when(rounds_to_zero, "0").otherwise(value)
    return F.when(is_number(value), normalized.try_cast(target_type))


def to_text(value: Column, source_type: DataType) -> Column:
    """Format a value for storage in a text column: ``17``, ``-.5``, ``05-MAY-24``."""
    if is_time(source_type):
        return format_short_date(value)
    if is_text(source_type):
        return empty_to_null(value)
    if is_float(source_type):
        return to_text(value.try_cast(FLOAT_DECIMAL_TYPE), FLOAT_DECIMAL_TYPE)
    text = display_text(value)
    if isinstance(source_type, DecimalType) and source_type.scale > 0:
        trimmed = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
        without_leading_zero = F.replace(trimmed, F.lit("0."), F.lit("."))
        return F.when(F.abs(value) < 1, without_leading_zero).otherwise(trimmed)
    return text


def display_text(value: Column) -> Column:
    """Format a value for display and export: ``17.50``, ``2024-03-10 02:30:00``."""
    # Unlike cast, try_cast never uses scientific notation for decimals, regardless of ANSI mode.
    return value.try_cast("string")


def whole_digits(number: Column) -> Column:
    """Count the integer digits of an exact number or its string form; 0 for magnitudes below 1."""
    integer_part = F.substring_index(F.trim(display_text(number)), ".", 1)
    return F.length(F.ltrim(integer_part, F.lit("+-0")))


def fraction_digits(number: Column) -> Column:
    """Count the decimal places of an exact number or its string form, ignoring trailing zeros."""
    fractional_part = F.split_part(display_text(number), F.lit("."), F.lit(2))
    return F.length(F.rtrim(fractional_part, F.lit("0 ")))
