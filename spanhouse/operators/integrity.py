"""Data integrity checks for a warehouse that does not enforce constraints.

Each check returns one row per ``rule``, with the violation count in ``faulty_rows``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.aggregates import total
from spanhouse.functions.calendar import (
    CALENDAR_ATTRIBUTES,
    FULL_DATE,
    calendar_columns,
    parse_full_date,
)
from spanhouse.layout import time_columns
from spanhouse.operators.linking import link_to_dates
from spanhouse.operators.periods import is_nonempty_period
from spanhouse.operators.repairs import COPIES, deduplicate_rows


def check_fact(fact: DataFrame, date_dimension: DataFrame) -> DataFrame:
    """Count duplicate fact rows and rows with a date missing from the date dimension."""
    roles = {time_col: f"_key_of_{time_col}" for time_col in time_columns(fact.schema)}
    joined = link_to_dates(deduplicate_rows(fact), date_dimension, roles)
    unmatched_checks = (
        F.col(time_col).isNotNull() & F.col(key_col).isNull()
        for time_col, key_col in roles.items()
    )
    return _count_violations(
        joined, missing_day=reduce(or_, unmatched_checks, F.lit(False))
    )


def check_dimension(dimension: DataFrame) -> DataFrame:
    """Count duplicate dimension rows and rows with an empty or undefined validity period."""
    return _count_violations(
        deduplicate_rows(dimension), never_valid=~is_nonempty_period().eqNullSafe(True)
    )


def check_dates(date_dimension: DataFrame) -> DataFrame:
    """Count duplicates, invalid dates and rows with incorrect attributes in a date dimension."""
    dates = deduplicate_rows(date_dimension).withColumn(
        "_day", parse_full_date(F.col(FULL_DATE))
    )
    day = F.col("_day")
    stored_attributes = F.struct(*(name for name, _, _ in CALENDAR_ATTRIBUTES))
    has_mismatch = day.isNotNull() & (
        stored_attributes != F.struct(*calendar_columns(day))
    )
    return _count_violations(
        dates, not_a_day=day.isNull(), wrong_attributes=has_mismatch
    )


def _count_violations(distinct_rows: DataFrame, **checks: Column) -> DataFrame:
    occurrences = F.col(COPIES)
    counts = distinct_rows.agg(
        total(occurrences - 1).alias("surplus_copy"),
        *(
            total(F.when(is_violated, occurrences)).alias(rule)
            for rule, is_violated in checks.items()
        ),
    )
    return counts.unpivot([], counts.columns, "rule", "faulty_rows")
