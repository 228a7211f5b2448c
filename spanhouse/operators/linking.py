"""Point-in-time joins for fact tables. None of them fan a fact out to all its candidate matches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.calendar import FULL_DATE, parse_full_date
from spanhouse.functions.comparison import all_not_null
from spanhouse.operators.history import SnapshotSpec, sightings
from spanhouse.operators.ordered import ForwardFill, add_running_aggregates
from spanhouse.operators.skew import lookup_join
from spanhouse.operators.timeline import SINCE, VALID_KEY, VALID_ROWS, build_timeline
from spanhouse.spec import KEY, START


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    join_keys: Sequence[str],
    fact_time_col: str,
    state_time_col: str,
    states_proxy: DataFrame | None = None,
) -> DataFrame:
    """Join each fact row to the latest state for its key at or before the fact's timestamp.

    ``states`` must have one row per key and timestamp. Null keys and timestamps never match, and
    unmatched facts get nulls. Both sides are sorted together and shuffled once. If ``states`` is
    expensive to compute, pass ``states_proxy`` to use in its place for hot key detection.
    """
    state_cols = [name for name in states.columns if name not in join_keys]
    # States sort first on ties. Facts follow by source partition, so duplicates can be split up.
    fact_events = facts.withColumn("_turn", F.spark_partition_id() + 1)

    def union_with_facts(df: DataFrame, *payload: Column) -> DataFrame:
        sort_cols = (
            F.col(state_time_col).alias(fact_time_col),
            F.lit(0).alias("_turn"),
        )
        state_events = df.filter(all_not_null(*join_keys, state_time_col)).select(
            *join_keys, *sort_cols, *payload
        )
        return fact_events.unionByName(state_events, allowMissingColumns=True)

    filled = add_running_aggregates(
        union_with_facts(states, F.struct(*state_cols).alias("_state")),
        join_keys,
        [fact_time_col, "_turn"],
        {"_found": ForwardFill(F.col("_state"))},
        spread_like=union_with_facts(states if states_proxy is None else states_proxy),
    )
    return filled.filter(F.col("_turn") > 0).select(*facts.columns, "_found.*")


def attach_state_as_of(
    facts: DataFrame, time_col: str, snapshots: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Add the time and state of each fact's latest entity snapshot at or before ``time_col``."""
    states = sightings(snapshots, spec).drop(*spec.precedence)
    return as_of_join(facts, states, [spec.entity], time_col, spec.time, snapshots)


def link_to_periods(
    facts: DataFrame, time_col: str, dimension: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Look up the dimension row that was valid at each fact's timestamp.

    ``valid_rows`` counts the rows with the same join key whose period contains the timestamp,
    and ``valid_key`` is the surrogate key of the most recently inserted one.
    """
    period_starts = dimension.withColumnRenamed(START, SINCE)
    joined = as_of_join(
        facts,
        build_timeline(dimension, join_keys),
        join_keys,
        time_col,
        SINCE,
        period_starts,
    )
    return joined.fillna(0, [VALID_ROWS]).select(*facts.columns, VALID_KEY, VALID_ROWS)


def link_to_dates(
    facts: DataFrame, date_dimension: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Add date dimension keys to facts. ``roles`` maps each time column to its output key column.

    Duplicate dates in the dimension resolve to their lowest key, so the join never fans out.
    """
    by_date = date_dimension.groupBy(parse_full_date(F.col(FULL_DATE)).alias("_day"))
    date_keys = by_date.agg(F.min(KEY).alias("_day_key"))
    max_lookup_rows = date_dimension.count()
    for time_col, key_col in roles.items():
        dated_facts = facts.withColumn("_day", F.col(time_col).cast("date"))
        joined = lookup_join(
            dated_facts, date_keys, ["_day"], table_rows=max_lookup_rows
        )
        facts = joined.select(*facts.columns, F.col("_day_key").alias(key_col))
    return facts
