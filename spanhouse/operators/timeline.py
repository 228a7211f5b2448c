"""Flatten a dimension's overlapping periods into a timeline of change points for as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.aggregates import total
from spanhouse.functions.clock import to_micros
from spanhouse.functions.comparison import all_not_null
from spanhouse.operators.narrowing import build_key_hash_filter
from spanhouse.operators.ordered import RunningMax, RunningSum, add_running_aggregates
from spanhouse.operators.periods import is_nonempty_period
from spanhouse.operators.skew import find_hot_keys, split_by_keys
from spanhouse.session import materialize
from spanhouse.spec import END, KEY, START

SINCE = "since"
VALID_ROWS = "valid_rows"
VALID_KEY = "valid_key"

MAX_LISTED_PERIODS = 256


def build_timeline(
    dimension: DataFrame, keys: Sequence[str], max_listed: int = MAX_LISTED_PERIODS
) -> DataFrame:
    """Return one row per key and time (``since``) at which the key's set of valid rows changes.

    ``valid_rows`` is the size of that set and ``valid_key`` its highest surrogate key. Keys with
    up to ``max_listed`` periods are processed as one array each; larger keys are distributed.
    """
    periods = dimension.filter(is_nonempty_period() & all_not_null(*keys)).select(
        *keys, START, END, KEY
    )
    hot_keys = find_hot_keys(periods, keys, max_listed)
    if hot_keys is None:
        return _steps_from_lists(periods, keys)
    hot_df, other_df = split_by_keys(periods, hot_keys)
    return _steps_from_lists(other_df, keys).unionByName(
        materialize(_steps_from_dyadic_blocks(hot_df, keys))
    )


def _boundary_events(start: Column, end: Column) -> Column:
    """Return an array of the period's start and exclusive end (``end`` plus one microsecond)."""
    return F.array(start, end + F.lit(timedelta(microseconds=1)))


def _steps_from_lists(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    grouped = periods.groupBy(*keys).agg(
        F.collect_list(F.struct(START, END, KEY)).alias("_all")
    )
    changes = F.flatten(
        F.transform("_all", lambda period: _boundary_events(period[START], period[END]))
    )
    steps = grouped.withColumn(SINCE, F.explode(F.array_distinct(changes)))
    valid = F.filter(
        "_all", lambda period: F.col(SINCE).between(period[START], period[END])
    )
    return steps.withColumn("_valid", valid[KEY]).select(
        *keys,
        SINCE,
        F.size("_valid").cast("long").alias(VALID_ROWS),
        F.array_max("_valid").alias(VALID_KEY),
    )


def _steps_from_dyadic_blocks(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute timeline steps for keys with any number of periods, in near-linear time.

    At level L, time is divided into blocks of 2**L microseconds. A period's level is the highest
    bit in which its bounds differ. At that level it splits into a suffix of an even block and a
    prefix of the next. All halves in a block therefore extend to the same boundary, so those
    containing a timestamp are found by a running sum and max towards that boundary. Each
    timestamp queries one block per level in use.
    """
    start_us = to_micros(F.col(START))
    end_us = to_micros(F.col(END))
    level = (F.length(F.bin(start_us.bitwiseXOR(end_us))) - 1).alias("_level")
    halves = periods.select(
        *keys,
        KEY,
        level,
        F.explode(F.array_distinct(F.array(start_us, end_us))).alias("_tick"),
    )
    endpoints = halves.groupBy(*keys, "_level", "_tick").agg(
        F.count("*").alias(VALID_ROWS), F.max(KEY).alias(VALID_KEY)
    )
    endpoints = materialize(_assign_blocks(endpoints, is_question=False))
    levels = [value for (value,) in endpoints.select("_level").distinct().collect()]
    changes = periods.select(
        *keys, F.explode(_boundary_events(F.col(START), F.col(END))).alias(SINCE)
    )
    timestamps = materialize(
        changes.distinct().withColumn("_tick", to_micros(F.col(SINCE)))
    )
    queries = _assign_blocks(
        timestamps.withColumn("_level", F.explode(F.lit(levels))), is_question=True
    )
    block_keys = [*keys, "_level", "_block"]
    filtered_queries = build_key_hash_filter(endpoints, block_keys, endpoints.count())(
        queries
    )
    cumulative = add_running_aggregates(
        filtered_queries.unionByName(endpoints, allowMissingColumns=True),
        block_keys,
        ["_towards_edge", "_is_question"],
        {
            VALID_ROWS: RunningSum(F.col(VALID_ROWS)),
            VALID_KEY: RunningMax(F.col(VALID_KEY)),
        },
    )
    # A timestamp whose blocks are all empty has no queries left, but still needs a timeline row.
    results = cumulative.filter("_is_question").unionByName(
        timestamps, allowMissingColumns=True
    )
    return results.groupBy(*keys, SINCE).agg(
        total(VALID_ROWS).alias(VALID_ROWS), F.max(VALID_KEY).alias(VALID_KEY)
    )


def _assign_blocks(events: DataFrame, is_question: bool) -> DataFrame:
    """Add each event's block at its level and a sort key increasing towards the shared boundary."""
    block = F.expr("shiftright(_tick, _level)")
    direction = 1 - 2 * block.bitwiseAND(1)
    return events.withColumns(
        {
            "_block": block,
            "_towards_edge": F.col("_tick") * direction,
            "_is_question": F.lit(is_question),
        }
    )
