"""Fact table reports: calendar rollups, as-was and as-is totals, and latest versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanhouse.functions.calendar import day_short, month_num, year_text
from spanhouse.functions.clock import month_start
from spanhouse.functions.comparison import all_not_null
from spanhouse.operators.history import SnapshotSpec, get_latest_states
from spanhouse.operators.linking import attach_state_as_of
from spanhouse.spec import KEY


def calendar_rollup(
    fact_df: DataFrame, time_col: str, member_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Roll up by year, month and weekday (``grain`` 3), with subtotals (2, 1) and grand total (0).

    Returns ``fact_rows``, the exact distinct count ``members`` and the sums of ``measures``. At
    each grain, a member is counted only in the first finest-grain group where it occurs. This
    makes the distinct counts additive, so subtotals come from one row per month and weekday.
    """
    day = F.col(time_col).cast("date")
    levels = {
        "year": F.year(day),
        "month_num": F.month(day),
        "day_short": F.dayofweek(day),
    }
    by_member_df = fact_df.groupBy(
        *(level.alias(name) for name, level in levels.items()), member_col
    ).agg(
        F.min(day).alias("_day"),
        F.count("*").alias("fact_rows"),
        *(F.sum(value).alias(name) for name, value in measures.items()),
    )
    first_seen_flags = _first_occurrence_flags(member_col, list(levels))
    additive_cols = ("fact_rows", *measures, *first_seen_flags)
    aggregates = F.min("_day").alias("_day"), *(
        F.zeroifnull(F.sum(n)).alias(n) for n in additive_cols
    )
    finest_grain_df = (
        by_member_df.withColumns(first_seen_flags).groupBy(*levels).agg(*aggregates)
    )
    grain = (len(levels) - F.bit_count(F.grouping_id())).alias("grain")
    labels = (
        F.when(F.col(name).isNotNull(), format_label(F.col("_day"))).alias(name)
        for name, format_label in zip(levels, (year_text, month_num, day_short))
    )
    member_count = F.array(*first_seen_flags)[F.col("grain")].alias("members")
    totals_df = finest_grain_df.rollup(*levels).agg(grain, *aggregates)
    return totals_df.select("grain", *labels, "fact_rows", member_count, *measures)


def as_was_and_as_is(
    fact_df: DataFrame,
    time_col: str,
    measure_col: str,
    snapshots_df: DataFrame,
    spec: SnapshotSpec,
) -> DataFrame:
    """Sum a measure per ``month`` by both historical and current entity state.

    ``as_was`` uses the entity's state at each fact's time and ``as_is`` its latest state. Facts
    with a null time or measure are excluded; those without a state are grouped under null.
    """
    entity_col = spec.entity
    state = F.struct(*spec.state)
    valid_df = fact_df.filter(all_not_null(time_col, measure_col)).select(
        entity_col, time_col, measure_col
    )
    monthly_df = (
        attach_state_as_of(valid_df, time_col, snapshots_df, spec)
        .groupBy(
            entity_col,
            month_start(F.col(time_col)).alias("month"),
            state.alias("_then"),
        )
        .agg(F.sum(measure_col).alias("_sum"))
    )
    # After aggregation, even a hot entity has only one row per month and state.
    joined_df = monthly_df.join(
        get_latest_states(snapshots_df, spec), entity_col, "left"
    )
    exploded_states = F.posexplode(F.array("_then", state)).alias("_is_now", "_state")
    unpivoted_df = joined_df.select("month", "_sum", exploded_states).select(
        "month", "_sum", "_is_now", "_state.*"
    )
    return unpivoted_df.groupBy("month", *spec.state).agg(
        F.zeroifnull(F.sum(F.when(F.col("_is_now") == 0, F.col("_sum")))).alias(
            "as_was"
        ),
        F.zeroifnull(F.sum(F.when(F.col("_is_now") == 1, F.col("_sum")))).alias(
            "as_is"
        ),
    )


def get_latest_versions(
    fact_df: DataFrame, business_key: str, measure_col: str
) -> DataFrame:
    """Return the last inserted row for each business key of an insert-only fact table.

    Adds the key's number of distinct ``versions``, and the ``change`` in ``measure_col`` since
    its first inserted row.
    """
    value_cols = [name for name in fact_df.columns if name not in (KEY, business_key)]
    versions_df = (
        fact_df.filter(all_not_null(business_key))
        .groupBy(business_key, *value_cols)
        .agg(F.min(KEY).alias("_first_key"), F.max(KEY).alias("_last_key"))
    )
    latest_df = versions_df.groupBy(business_key).agg(
        F.max("_last_key").alias(KEY),
        *(F.max_by(name, "_last_key").alias(name) for name in value_cols),
        F.count("*").alias("versions"),
        F.min_by(measure_col, "_first_key").alias("_original"),
    )
    change = (F.col(measure_col) - F.col("_original")).alias("change")
    return latest_df.select(*fact_df.columns, "versions", change)


def _first_occurrence_flags(
    member_col: str, levels: Sequence[str]
) -> dict[str, Column]:
    """Build a 0/1 flag per grain, starting at grain 0, marking a member's first row per group."""
    # Even a hot member has at most seven rows per month here.
    member_window = Window.partitionBy(member_col).orderBy(*levels)
    is_first = F.row_number().over(member_window) == 1
    flags = []
    for level in levels:
        flags.append(is_first)
        is_first |= ~F.col(level).eqNullSafe(F.lag(level).over(member_window))
    return {
        f"_debut_{grain}": (flag & all_not_null(member_col)).cast("int")
        for grain, flag in enumerate([*flags, F.lit(True)])
    }
