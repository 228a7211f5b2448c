"""Interval join of two tables on equal keys and overlapping periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.clock import to_seconds
from spanhouse.functions.comparison import all_not_null
from spanhouse.operators.periods import is_nonempty_period
from spanhouse.operators.skew import (
    two_sided_salted_join,
    min_slice_rows,
    split_by_keys,
)
from spanhouse.session import materialize
from spanhouse.spec import END, START

# Up to this many periods per key, pairwise comparison is cheaper than shuffling time blocks.
MAX_COMPARED_PERIODS = 1024

_OTHER_START = "_other_start"
_OTHER_END = "_other_end"


def overlap_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    max_compared: int = MAX_COMPARED_PERIODS,
    key_pairs: int | None = None,
) -> DataFrame:
    """Join on equal non-null keys and overlapping periods, returning each pair's intersection.

    Column names must differ between the sides, except for the keys and period bounds. A key with
    at most ``max_compared`` periods on one side is joined directly. A key with more on both sides
    is joined on time blocks, so the cost scales with the matches rather than all possible pairs.
    Pass ``key_pairs``, the number of row pairs sharing a key, to skip counting for a small join.
    """
    is_joinable = is_nonempty_period() & all_not_null(*keys)
    left_df = left_df.filter(is_joinable)
    right_df = right_df.filter(is_joinable).withColumnsRenamed(
        {START: _OTHER_START, END: _OTHER_END}
    )
    if key_pairs is not None and key_pairs <= min_slice_rows(left_df.sparkSession):
        candidates_df = left_df.join(right_df, list(keys))
    else:
        candidates_df = _find_candidate_pairs(left_df, right_df, keys, max_compared)
    overlaps = (F.col(START) <= F.col(_OTHER_END)) & (F.col(_OTHER_START) <= F.col(END))
    intersection = {
        START: F.greatest(START, _OTHER_START),
        END: F.least(END, _OTHER_END),
    }
    return (
        candidates_df.filter(overlaps)
        .withColumns(intersection)
        .drop(_OTHER_START, _OTHER_END)
    )


def _find_candidate_pairs(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], max_compared: int
) -> DataFrame:
    tagged_keys_df = left_df.select(*keys, F.lit(True).alias("_left")).union(
        right_df.select(*keys, F.lit(False))
    )
    counts = F.count_if("_left"), F.count_if(~F.col("_left"))
    key_counts_df = tagged_keys_df.groupBy(*keys).agg(
        F.least(*counts).alias("_fewer"), F.greatest(*counts).alias("_more")
    )
    max_smaller_side, max_larger_side = (
        n or 0 for n in key_counts_df.agg(F.max("_fewer"), F.max("_more")).first()
    )
    if max_smaller_side <= max_compared:
        has_hot_key = max_larger_side > min_slice_rows(left_df.sparkSession)
        return (
            two_sided_salted_join(left_df, right_df, keys)
            if has_hot_key
            else left_df.join(right_df, list(keys))
        )

    heavy_keys_df = materialize(
        key_counts_df.filter(F.col("_fewer") > max_compared).select(*keys)
    )
    left_heavy_df, left_light_df = split_by_keys(left_df, heavy_keys_df)
    right_heavy_df, right_light_df = split_by_keys(right_df, heavy_keys_df)
    # When two periods overlap, the later start falls within the other period.
    left_later_df = _point_in_period_join(
        left_heavy_df, START, right_heavy_df, _OTHER_START, _OTHER_END, keys
    )
    right_later_df = _point_in_period_join(
        right_heavy_df, _OTHER_START, left_heavy_df, START, END, keys
    )
    return (
        two_sided_salted_join(left_light_df, right_light_df, keys)
        .unionByName(left_later_df.filter(F.col(START) >= F.col(_OTHER_START)))
        .unionByName(right_later_df.filter(F.col(START) < F.col(_OTHER_START)))
    )


def _point_in_period_join(
    points_df: DataFrame,
    time_col: str,
    periods_df: DataFrame,
    start_col: str,
    end_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each row once to every period of its key containing ``time_col``, at second precision.

    Each period is decomposed into aligned blocks of 1, 2, 4, ... seconds (dyadic intervals), at
    most two per size. A second falls in one block of each size, and in at most one per period.
    """
    start_second = to_seconds(F.col(start_col))
    stop_second = to_seconds(F.col(end_col)) + 1
    ranges_df = periods_df.withColumns({"_first": start_second, "_stop": stop_second})
    max_duration = ranges_df.agg(F.max(F.col("_stop") - F.col("_first"))).first()[0]
    levels = F.explode(F.sequence(F.lit(0), F.lit(max_duration.bit_length() - 1)))
    blocks_df = ranges_df.withColumn("_level", levels).withColumn(
        "_block", F.explode(_tiles_on_level())
    )
    probes_df = (
        points_df.withColumn("_second", to_seconds(F.col(time_col)))
        .withColumn("_level", levels)
        .withColumn("_block", F.expr("shiftright(_second, _level)"))
    )
    join_keys = [*keys, "_level", "_block"]
    joined_df = two_sided_salted_join(
        probes_df.drop("_second"), blocks_df.drop("_first", "_stop"), join_keys
    )
    return joined_df.drop("_level", "_block")


def _tiles_on_level() -> Column:
    """Return the blocks at ``_level`` that fit within a period but whose parent block does not."""
    first_block = F.expr("shiftright(_first - 1, _level) + 1")
    last_block = F.expr("shiftright(_stop, _level) - 1")
    edge_blocks = F.array(
        F.when(first_block.bitwiseAND(1) == 1, first_block),
        F.when(last_block.bitwiseAND(1) == 0, last_block),
    )
    return F.when(first_block <= last_block, F.array_compact(edge_blocks))
