"""Read-only reconciliation of a target table against its source."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.aggregates import total
from spanhouse.functions.comparison import any_null
from spanhouse.layout import column
from spanhouse.operators.mapping import resolve_conversions
from spanhouse.operators.matching import (
    SOURCE_COUNT,
    TARGET_COUNT,
    count_row_occurrences,
)
from spanhouse.spec import END, KEY, START, ColumnSpec, Number, to_column_specs


def reconcile(
    source_df: DataFrame, fact_df: DataFrame, group_key: Column, measure_col: str
) -> DataFrame:
    """Count differences between a fact table and its source per group, with control totals.

    Source rows absent from the fact table are missing. Fact rows absent from the source are
    stale, and duplicates in excess of the source count are surplus.
    """
    source_count = F.col(SOURCE_COUNT)
    target_count = F.col(TARGET_COUNT)
    grouped = count_row_occurrences(source_df, fact_df).groupBy(group_key)
    return grouped.agg(
        total(source_count).alias("source_rows"),
        total(target_count).alias("fact_rows"),
        total(F.when(source_count > target_count, source_count - target_count)).alias(
            "missing_rows"
        ),
        total(F.when(source_count == 0, target_count)).alias("stale_rows"),
        total(
            F.when(
                (source_count > 0) & (target_count > source_count),
                target_count - source_count,
            )
        ).alias("surplus_rows"),
        F.zeroifnull(F.sum(source_count * F.col(measure_col))).alias(
            f"source_{measure_col}"
        ),
        F.zeroifnull(F.sum(target_count * F.col(measure_col))).alias(
            f"fact_{measure_col}"
        ),
    )


def preview_strict_fact_merge(
    source_df: DataFrame, fact_df: DataFrame, columns: Iterable[ColumnSpec | str]
) -> DataFrame:
    """Return the distinct rows that a merge using plain ``=`` on unconverted values would insert.

    ``reason`` is ``new`` if a regular load would also insert the row. Otherwise the row already
    exists, and fails to match only because of a ``null_value`` or ``rounding``.
    """
    specs = to_column_specs(columns)
    conversions = resolve_conversions(source_df.schema, specs)
    col_names = [spec.name for spec in specs]
    rounding_checks = (
        column(spec.source) != conversion.value
        for spec, conversion in zip(specs, conversions)
        if isinstance(spec.type, Number)
    )
    is_rounded = F.coalesce(reduce(or_, rounding_checks, F.lit(False)), F.lit(False))
    converted_df = source_df.select(
        *(conversion.checked_value for conversion in conversions),
        is_rounded,
        F.lit(False),
    )
    combined_df = converted_df.union(
        fact_df.select(*col_names, F.lit(None), F.lit(True))
    )
    distinct_df = (
        combined_df.toDF(*col_names, "_rounded", "_stored")
        .groupBy(*col_names)
        .agg(F.max("_rounded").alias("_rounded"), F.max("_stored").alias("_stored"))
        .filter(F.col("_rounded").isNotNull())
    )
    reason = (
        F.when(~F.col("_stored"), "new")
        .when(any_null(col_names), "null_value")
        .when(F.col("_rounded"), "rounding")
    )
    return distinct_df.select(*col_names, reason.alias("reason")).dropna(
        subset="reason"
    )


def preview_strict_dimension_merge(
    periods_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Return the periods a merge on plain ``=`` would insert, with an ``already_stored`` flag."""
    already_stored = F.col(TARGET_COUNT) > 0
    source_df = count_row_occurrences(periods_df, dimension_df).filter(
        F.col(SOURCE_COUNT) > 0
    )
    inserts_df = source_df.filter(~already_stored | any_null(periods_df.columns))
    return inserts_df.select(
        *periods_df.columns, already_stored.alias("already_stored")
    )


def preview_reload(
    source_df: DataFrame,
    dimension_df: DataFrame,
    attributes: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Compare each member's last inserted period with the one derived from the current source."""
    combined_df = source_df.select(*attributes, time_col).unionByName(
        dimension_df.select(*attributes, KEY, START, END), allowMissingColumns=True
    )
    members_df = combined_df.groupBy(*attributes).agg(
        F.min(F.col(KEY).isNull()).alias("_only_source"),
        F.max(F.col(KEY).isNull()).alias("_in_source"),
        F.max_by(START, KEY).alias("old_start"),
        F.max_by(END, KEY).alias("old_end"),
        F.min(time_col).alias("new_start"),
        F.max(time_col).alias("new_end"),
    )
    bounds = [F.col(name) for name in ("old_start", "old_end", "new_start", "new_end")]
    old_start, old_end, new_start, new_end = bounds
    change_type = (
        F.when(F.col("_only_source"), "new")
        .when(~F.col("_in_source"), "gone")
        .when(old_start.eqNullSafe(new_start) & old_end.eqNullSafe(new_end), "same")
        .when(any_null(bounds), "undated")
        .when((new_start <= old_start) & (new_end >= old_end), "grown")
        .when((new_start >= old_start) & (new_end <= old_end), "shrunk")
        .otherwise("moved")
    )
    return members_df.select(*attributes, *bounds, change_type.alias("verdict"))
