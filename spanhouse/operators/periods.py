"""Build valid-time periods from timestamps, and query and merge them.

A period is the closed interval from ``start_date`` to ``end_date``, so it may be a single
instant. A period is empty if either bound is null or it ends before it starts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanhouse.functions.clock import seconds_between, timestamp_ntz_literal
from spanhouse.functions.comparison import all_not_null
from spanhouse.operators.ordered import RunningMax, RunningSum, add_running_aggregates
from spanhouse.spec import END, KEY, START


def build_valid_time_periods(
    df: DataFrame, attributes: Sequence[Column | str], time_col: str, *measures: Column
) -> DataFrame:
    """Build one period per attribute combination, from its earliest to its latest non-null time.

    Interruptions are ignored: the history A, B, A produces one period for A that contains B's.
    """
    return df.groupBy(*attributes).agg(
        F.min(time_col).alias(START), F.max(time_col).alias(END), *measures
    )


def bounding_periods(
    periods_df: DataFrame, attributes: Sequence[str], *measures: Column
) -> DataFrame:
    """Return one period per attribute combination, from its earliest start to its latest end."""
    return periods_df.groupBy(*attributes).agg(
        F.min(START).alias(START), F.max(END).alias(END), *measures
    )


def is_nonempty_period() -> Column:
    """Check whether a row's period contains at least one instant."""
    return F.col(START) <= F.col(END)


def timeslice(
    dimension_df: DataFrame, attributes: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return each member's last inserted row valid at ``as_of``, with a ``valid_rows`` count."""
    valid_df = dimension_df.filter(
        timestamp_ntz_literal(as_of).between(F.col(START), F.col(END))
    )
    members_df = valid_df.groupBy(*attributes).agg(
        F.max(KEY).alias(KEY),
        F.max_by(START, KEY).alias(START),
        F.max_by(END, KEY).alias(END),
        F.count("*").alias("valid_rows"),
    )
    return members_df.select(KEY, *attributes, START, END, "valid_rows")


def compare_instants(
    dimension_df: DataFrame,
    attributes: Sequence[str],
    earlier: datetime,
    later: datetime,
) -> DataFrame:
    """Classify each member valid at either of two instants as joined, left or stayed."""
    was_valid, is_valid = (
        timestamp_ntz_literal(ts).between(F.col(START), F.col(END))
        for ts in (earlier, later)
    )
    change = (
        F.when(~F.max(was_valid), "joined")
        .when(~F.max(is_valid), "left")
        .otherwise("stayed")
    )
    return (
        dimension_df.filter(was_valid | is_valid)
        .groupBy(*attributes)
        .agg(change.alias("change"))
    )


def clip_to_window(periods_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the rows overlapping a time window, with clipped bounds and their ``placement``."""
    window_start = timestamp_ntz_literal(start)
    window_end = timestamp_ntz_literal(end)
    starts_before = F.col(START) < window_start
    ends_after = F.col(END) > window_end
    clipped_start = F.greatest(START, window_start)
    clipped_end = F.least(END, window_end)
    placement = (
        F.when(starts_before & ends_after, "spans")
        .when(starts_before, "enters")
        .when(ends_after, "leaves")
        .otherwise("inside")
    )
    overlap_df = periods_df.filter(
        is_nonempty_period()
        & (F.col(START) <= window_end)
        & (F.col(END) >= window_start)
    )
    return overlap_df.withColumns(
        {
            "cut_start": clipped_start,
            "cut_end": clipped_end,
            "cut_seconds": seconds_between(clipped_start, clipped_end),
            "placement": placement,
        }
    )


def merge_periods(
    periods_df: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge each key's periods that are at most ``max_gap`` apart (gaps and islands).

    ``weight_col`` is summed per island. ``gap_seconds`` is the time since the end of the key's
    previous island.
    """
    nonempty_df = periods_df.filter(is_nonempty_period())
    by_start_df = nonempty_df.groupBy(*keys, START).agg(
        F.max(END).alias(END), F.sum(weight_col).alias(weight_col)
    )
    start = F.col(START)
    prev_max_end = F.col("_reach")
    starts_island = prev_max_end.isNull() | (start > prev_max_end + F.lit(max_gap))
    running_df = add_running_aggregates(
        by_start_df,
        keys,
        [START],
        {"_reach": RunningMax(F.col(END), inclusive=False)},
        {"_stretch": RunningMax(F.when(starts_island, start))},
        spread_like=nonempty_df,
    )
    gap = F.max(F.when(starts_island, seconds_between(prev_max_end, start))).alias(
        "gap_seconds"
    )
    islands_df = bounding_periods(
        running_df, [*keys, "_stretch"], F.sum(weight_col).alias(weight_col), gap
    )
    return islands_df.drop("_stretch")


def find_coverage_gaps(
    lifespans_df: DataFrame, periods_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the intervals within each key's single lifespan that none of its periods covers.

    Time is treated as continuous: a gap runs from one period's end to the next one's start and
    has a positive length. Sentinel periods cover all time before the lifespan and its last
    instant, so one pass in start order finds the gaps without a join.
    """
    coverage_df = periods_df.filter(is_nonempty_period() & all_not_null(*keys))
    by_start_df = coverage_df.groupBy(*keys, START).agg(F.max(END).alias(END))
    start_sentinel = F.struct(F.lit(None).alias(START), F.col(START).alias(END))
    end_sentinel = F.struct(F.col(END).alias(START), F.col(END).alias(END))
    sentinels_df = lifespans_df.filter(
        is_nonempty_period() & all_not_null(*keys)
    ).select(
        *keys,
        F.inline(F.array(start_sentinel, end_sentinel)),
        F.col(END).alias("_life_end"),
    )
    running_df = add_running_aggregates(
        by_start_df.unionByName(sentinels_df, allowMissingColumns=True),
        keys,
        [START],
        {
            "gap_start": RunningMax(F.col(END), inclusive=False),
            "_until": RunningMax(F.col("_life_end")),
        },
        spread_like=coverage_df,
    )
    gap_start = F.col("gap_start")
    gap_end = F.col(START)
    return running_df.filter(
        (gap_start < gap_end) & (gap_end <= F.col("_until"))
    ).select(
        *keys,
        gap_start,
        gap_end.alias("gap_end"),
        seconds_between(gap_start, gap_end).alias("gap_seconds"),
    )


def count_overlaps(
    dimension_df: DataFrame, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each row, count the other rows in its group whose periods overlap its own.

    ``scopes`` maps each output column to its grouping columns; nulls compare equal. A sweep line
    avoids a self-join: a period overlaps those that have started by its end, minus those that
    ended before its start.
    """
    group_cols = list(dict.fromkeys(name for keys in scopes.values() for name in keys))
    start_event = F.struct(F.col(START).alias("_time"), F.lit(0).alias("_closes"))
    end_event = F.struct(F.col(END).alias("_time"), F.lit(1).alias("_closes"))
    events_df = dimension_df.filter(is_nonempty_period()).select(
        KEY, *group_cols, F.inline(F.array(start_event, end_event))
    )
    end_flag = F.col("_closes")
    running_counts = {
        "_started": RunningSum(1 - end_flag),
        "_ended": RunningSum(end_flag),
    }
    contribution = F.when(end_flag == 1, F.col("_started") - 1).otherwise(
        -F.col("_ended")
    )
    running_df = events_df
    for name, keys in scopes.items():
        running_df = add_running_aggregates(
            running_df,
            keys,
            ["_time", "_closes", KEY],
            running_counts,
            spread_like=events_df,
        )
        running_df = running_df.withColumn(name, contribution).drop(*running_counts)
    return running_df.groupBy(KEY, *group_cols).agg(
        *(F.sum(name).alias(name) for name in scopes)
    )


def count_members_by_day(
    periods_df: DataFrame, keys: Sequence[str], member_col: str, count_col: str
) -> DataFrame:
    """Return each key's maximal date ranges with a constant, positive distinct member count.

    Both windows process at most one row per calendar day, however many periods a key has.
    """
    first_day = F.col("first_day")
    stop_day = F.col("_stop_day")
    ranges_df = (
        periods_df.filter(is_nonempty_period() & all_not_null(*keys, member_col))
        .groupBy(*keys, member_col, F.col(START).cast("date").alias("first_day"))
        .agg(F.date_add(F.max(END).cast("date"), 1).alias("_stop_day"))
    )
    member_window = Window.partitionBy(*keys, member_col).orderBy(first_day)
    prev_max_stop = F.max(stop_day).over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_df = ranges_df.withColumn(
        "first_day", F.greatest(first_day, prev_max_stop)
    )
    start_event = F.struct(first_day, F.lit(1).alias("_change"))
    end_event = F.struct(stop_day.alias("first_day"), F.lit(-1).alias("_change"))
    changes_df = (
        disjoint_df.filter(first_day < stop_day)
        .select(*keys, F.inline(F.array(start_event, end_event)))
        .groupBy(*keys, first_day)
        .agg(F.sum("_change").alias("_change"))
        .filter(F.col("_change") != 0)
    )
    key_window = Window.partitionBy(*keys).orderBy(first_day)
    counts_df = changes_df.select(
        *keys,
        first_day,
        F.date_sub(F.lead(first_day).over(key_window), 1).alias("last_day"),
        F.sum("_change").over(key_window).alias(count_col),
    )
    return counts_df.filter(F.col(count_col) > 0)
