"""Find the rows an insert-only merge would add: source rows with no match in the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.comparison import any_null
from spanhouse.layout import column
from spanhouse.operators.skew import materialize_with_sizes
from spanhouse.spec import END, START

SOURCE_COUNT = "_offered_copies"
TARGET_COUNT = "_stored_copies"


def count_row_occurrences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row on both sides, using the columns of ``source``.

    Comparison is null-safe. This uses a single aggregation instead of a join, so duplicates are
    counted map-side and a heavily duplicated row is shuffled only once per task.
    """
    columns = [column(name) for name in source.columns]
    is_source = F.col("_is_offered")
    combined = source.select(*columns, F.lit(True).alias("_is_offered")).union(
        target.select(*columns, F.lit(False))
    )
    return combined.groupBy(*columns).agg(
        F.count_if(is_source).alias(SOURCE_COUNT),
        F.count_if(~is_source).alias(TARGET_COUNT),
    )


def count_new_rows(
    source: DataFrame, target: DataFrame, null_safe: bool = True
) -> DataFrame:
    """Count the occurrences of each source row that matches no target row on all source columns.

    If ``null_safe`` is false, nulls never match, so every source row containing a null is new.
    """
    is_new = F.col(TARGET_COUNT) == 0
    if not null_safe:
        is_new |= any_null(map(column, source.columns)) & (F.col(SOURCE_COUNT) > 0)
    return count_row_occurrences(source, target).filter(is_new).drop(TARGET_COUNT)


def find_new_rows(
    source: DataFrame, target: DataFrame, null_safe: bool = True
) -> DataFrame:
    """Return the source rows that have no match in the target, preserving duplicates."""
    return materialize_with_sizes(
        count_new_rows(source, target, null_safe), SOURCE_COUNT
    ).rows


def find_new_distinct_rows(
    source: DataFrame, target: DataFrame, null_safe: bool = True
) -> DataFrame:
    """Return the distinct source rows that have no match in the target."""
    return count_new_rows(source, target, null_safe).drop(SOURCE_COUNT)


def find_new_periods(
    periods: DataFrame,
    dimension: DataFrame,
    match_period: bool = True,
    null_safe: bool = True,
) -> DataFrame:
    """Return the periods, one per member, that are not already in the dimension.

    A period matches a dimension row with the same attributes, start and end; overlapping is not
    enough. If ``match_period`` is false, only the attributes are compared.
    """
    if match_period:
        return find_new_distinct_rows(periods, dimension, null_safe)
    attributes = [name for name in periods.columns if name not in (START, END)]
    members = dimension.select(F.struct(*attributes).alias("_member"))
    if not null_safe:
        members = members.filter(
            ~any_null(F.col("_member")[name] for name in attributes)
        )
    return periods.join(
        members.distinct(), F.struct(*attributes) == F.col("_member"), "left_anti"
    )
