"""Repair warehouse tables that contain duplicate or superseded rows from earlier loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.calendar import FULL_DATE, calendar_columns, parse_full_date
from spanhouse.functions.clock import to_micros
from spanhouse.operators.keys import add_surrogate_keys
from spanhouse.operators.ordered import RunningMax, add_running_aggregates
from spanhouse.operators.periods import bounding_periods, is_nonempty_period
from spanhouse.operators.skew import lookup_join, salted_join
from spanhouse.session import materialize
from spanhouse.spec import END, KEY, START

COPIES = "copies"


@dataclass(frozen=True)
class RekeyedDimension:
    """A rebuilt dimension and the old-to-new key mapping used to remap fact foreign keys."""

    dimension: DataFrame
    key_map: DataFrame


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the lowest surrogate key and counting occurrences in ``copies``."""
    value_cols = [name for name in df.columns if name != KEY]
    deduped_df = df.groupBy(*value_cols).agg(
        F.min(KEY).alias(KEY), F.count("*").alias(COPIES)
    )
    return deduped_df.select(*df.columns, COPIES)


def rebuild_dates(date_dimension_df: DataFrame) -> DataFrame:
    """Return one row per valid date, with its lowest key, ``copies`` and recomputed attributes."""
    deduped_df = deduplicate_rows(date_dimension_df.select(KEY, FULL_DATE))
    valid_dates_df = deduped_df.withColumn(
        "_day", parse_full_date(F.col(FULL_DATE))
    ).dropna(subset="_day")
    return valid_dates_df.select(KEY, *calendar_columns(F.col("_day")), COPIES)


def drop_superseded(
    dimension_df: DataFrame, attributes: Sequence[str]
) -> RekeyedDimension:
    """Drop periods contained in another period of the same member, preserving surrogate keys.

    Among the periods that contain a row, the survivor is chosen by latest end, then earliest
    start, then lowest key. Rows with empty periods are always kept and map to themselves.
    """
    start = F.col(START)
    end = F.col(END)
    key = F.col(KEY)
    current_row = F.struct(
        key.alias("kept_key"), start.alias("kept_start"), end.alias("kept_end")
    )
    priority = F.struct(
        end,
        (-to_micros(start)).alias("earliness"),
        F.bitwise_not(key).alias("seniority"),
        current_row.alias("row"),
    )
    running_df = add_running_aggregates(
        dimension_df.withColumn("_longest_first", -to_micros(end)),
        attributes,
        [START, "_longest_first", KEY],
        {"_best": RunningMax(F.when(is_nonempty_period(), priority))},
    )
    survivor = F.when(is_nonempty_period(), F.col("_best.row")).otherwise(current_row)
    resolved_df = materialize(
        running_df.select(*dimension_df.columns, survivor.alias("_survivor"))
    )
    is_superseded = F.col("_survivor.kept_key") != key
    return RekeyedDimension(
        dimension=resolved_df.filter(~is_superseded).drop("_survivor"),
        key_map=resolved_df.select(
            KEY, "_survivor.*", is_superseded.alias("superseded")
        ),
    )


def remap_foreign_keys(
    fact_df: DataFrame, foreign_key: str, key_map_df: DataFrame
) -> DataFrame:
    """Remap a fact table's ``foreign_key`` column using a two-column (old key, new key) mapping.

    Also adds ``old_key`` and an ``outcome``: kept, moved, unlinked (null key) or orphan (key not
    in the mapping). Unlinked and orphan rows keep their original value.
    """
    old_key = F.col(foreign_key)
    new_key = F.col("_new_key")
    outcome = (
        F.when(old_key.isNull(), "unlinked")
        .when(new_key.isNull(), "orphan")
        .when(new_key == old_key, "kept")
        .otherwise("moved")
    )
    columns = (
        F.coalesce(new_key, old_key).alias(foreign_key) if name == foreign_key else name
        for name in fact_df.columns
    )
    mapped_df = lookup_join(
        fact_df, key_map_df.toDF(foreign_key, "_new_key"), [foreign_key]
    )
    return mapped_df.select(
        *columns, old_key.alias("old_key"), outcome.alias("outcome")
    )


def regrain(dimension_df: DataFrame, attributes: Sequence[str]) -> RekeyedDimension:
    """Roll up a dimension's existing rows to fewer attributes and assign new surrogate keys.

    Each row includes its input row count (``merged_rows``) and lowest old key (``first_old_key``).
    """
    lineage_aggs = F.count("*").alias("merged_rows"), F.min(KEY).alias("first_old_key")
    rolled_up_df = add_surrogate_keys(
        bounding_periods(dimension_df, attributes, *lineage_aggs)
    )
    join_key = F.struct(*attributes).alias("_member")
    old_keys_df = dimension_df.select(join_key, F.col(KEY).alias("old_key"))
    new_keys_df = rolled_up_df.select(join_key, F.col(KEY).alias("new_key"))
    return RekeyedDimension(
        rolled_up_df, salted_join(old_keys_df, new_keys_df, ["_member"]).drop("_member")
    )
