"""Extract and generate the calendar days that populate a date dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from spanhouse.functions.calendar import (
    CALENDAR_ATTRIBUTES,
    FULL_DATE,
    calendar_columns,
    parse_full_date,
)
from spanhouse.functions.clock import calendar_day
from spanhouse.layout import column, sized_field
from spanhouse.operators.matching import find_new_distinct_rows
from spanhouse.session import materialize
from spanhouse.spec import KEY

DAY = "calendar_day"

DATE_DIMENSION_SCHEMA = StructType(
    [
        sized_field(KEY, LongType()),
        *(
            sized_field(name, StringType(), width)
            for name, width, _ in CALENDAR_ATTRIBUTES
        ),
    ]
)


def distinct_days(df: DataFrame, time_columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null dates across ``time_columns`` in a single scan."""
    days = F.array(*(column(name).cast("date") for name in time_columns))
    return (
        df.select(F.explode(days).alias(DAY)).filter(F.col(DAY).isNotNull()).distinct()
    )


def find_new_days(days: DataFrame, date_dimension: DataFrame) -> DataFrame:
    """Return the days with no matching ``DD/MM/YYYY`` value in the date dimension."""
    existing_days = date_dimension.select(parse_full_date(F.col(FULL_DATE)).alias(DAY))
    return find_new_distinct_rows(days, existing_days)


def days_between(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range((end - start).days + 1)
    return offsets.select(
        F.date_add(calendar_day(start), F.col("id").cast("int")).alias(DAY)
    )


def build_dense_calendar(df: DataFrame, count_aliases: Mapping[str, str]) -> DataFrame:
    """Build a gap-free calendar from the earliest to the latest date in the given time columns.

    ``count_aliases`` maps each time column to the output column for its daily row count.
    """
    tagged_days = [
        F.struct(column(time_col).cast("date").alias(DAY), F.lit(index).alias("origin"))
        for index, time_col in enumerate(count_aliases)
    ]
    aliases = list(count_aliases.values())
    daily_counts = materialize(
        df.select(F.inline(F.array(*tagged_days)))
        .filter(F.col(DAY).isNotNull())
        .groupBy(DAY)
        .agg(
            *(
                F.count_if(F.col("origin") == i).alias(name)
                for i, name in enumerate(aliases)
            )
        )
    )
    start, end = daily_counts.agg(F.min(DAY), F.max(DAY)).first()
    if start is not None:
        daily_counts = days_between(df.sparkSession, start, end).join(
            daily_counts, DAY, "left"
        )
    return daily_counts.fillna(0, aliases).select(
        DAY, *calendar_columns(F.col(DAY)), *aliases
    )
