"""Aggregate the facts that fall within each period of a valid-time dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.comparison import all_not_null
from spanhouse.operators.narrowing import build_key_filter
from spanhouse.operators.ordered import RunningSum, add_running_aggregates
from spanhouse.operators.periods import is_nonempty_period
from spanhouse.operators.skew import find_hot_keys, split_by_keys, salted_join
from spanhouse.spec import END, START

MAX_JOINED_PERIODS = 16


def totals_per_period(
    periods: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    max_joined: int = MAX_JOINED_PERIODS,
) -> DataFrame:
    """Compute ``fact_rows``, ``fact_days`` and measure sums for each key's distinct periods.

    A fact counts in every period that contains it; ``fact_days`` counts distinct calendar days.
    Keys with up to ``max_joined`` periods use a join. Larger keys use differences of running
    sums, which avoids joining each fact to all of the key's periods.
    """
    valid_facts = facts.filter(all_not_null(*keys, time_col))
    fact_events = valid_facts.select(*keys, F.col(time_col).alias("_time"), *measures)
    hot_keys = find_hot_keys(periods, keys, max_joined)
    if hot_keys is None:
        return _totals_via_join(periods, fact_events, keys, measures)
    hot_df, other_df = split_by_keys(periods, hot_keys)
    hot_totals = _totals_via_running_sums(
        hot_df, build_key_filter(hot_keys, keys)(fact_events), keys, measures
    )
    return _totals_via_join(other_df, fact_events, keys, measures).unionByName(
        hot_totals
    )


def _totals_via_join(
    periods: DataFrame, facts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    event_time = F.col("_time")
    daily_totals = (
        salted_join(facts, periods, keys)
        .filter(event_time.between(F.col(START), F.col(END)))
        .groupBy(*periods.columns, event_time.cast("date").alias("_day"))
        .agg(
            F.count("*").alias("fact_rows"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    all_periods = daily_totals.unionByName(periods, allowMissingColumns=True)
    return all_periods.groupBy(*periods.columns).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("fact_rows", *measures)),
        F.count("_day").alias("fact_days"),
    )


def _totals_via_running_sums(
    periods: DataFrame, facts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    totals_by_time = facts.groupBy(*keys, "_time").agg(
        F.count("*").alias("fact_rows"), *(F.sum(name).alias(name) for name in measures)
    )
    bounds = _period_boundary_events(periods)
    events = bounds.unionByName(
        totals_by_time.withColumn("_side", F.lit(0)), allowMissingColumns=True
    )
    sum_cols = ["fact_rows", *measures]
    order_cols = ["_time", "_side"]
    cumulative = add_running_aggregates(
        events.unionByName(_day_boundary_events(facts, keys), allowMissingColumns=True),
        keys,
        order_cols,
        {
            name: RunningSum(F.col(name))
            for name in (*sum_cols, "_days_begun", "_days_over")
        },
        spread_like=bounds.select(*keys, *order_cols).union(
            facts.select(*keys, "_time", F.lit(0))
        ),
    )
    side = F.col("_side")
    overlap_days = F.sum(
        F.when(side > 0, F.col("_days_begun")).otherwise(-F.col("_days_over"))
    )
    totals = (
        cumulative.filter(side != 0)
        .groupBy(*periods.columns)
        .agg(
            *(F.sum(side * F.col(n)).alias(n) for n in sum_cols),
            overlap_days.alias("fact_days"),
        )
    )
    # A period between two facts on the same day overlaps that day but contains no facts.
    return totals.withColumn("fact_days", F.least("fact_days", "fact_rows"))


def _period_boundary_events(periods: DataFrame) -> DataFrame:
    """Return two events per period, which sort just before its start and just after its end."""
    events = (
        F.struct(
            F.when(is_nonempty_period(), F.col(bound)).alias("_time"),
            F.lit(side).alias("_side"),
        )
        for bound, side in ((START, -1), (END, 1))
    )
    return periods.select("*", F.inline(F.array(*events)))


def _day_boundary_events(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return two events per key and day, at the times of its first and last facts."""
    days = facts.groupBy(*keys, F.col("_time").cast("date")).agg(
        F.min("_time").alias("_first"), F.max("_time").alias("_last")
    )
    events = (
        F.struct(
            F.col(bound).alias("_time"),
            F.lit(0).alias("_side"),
            F.lit(is_start).alias("_days_begun"),
            F.lit(1 - is_start).alias("_days_over"),
        )
        for bound, is_start in (("_first", 1), ("_last", 0))
    )
    return days.select(*keys, F.inline(F.array(*events)))
