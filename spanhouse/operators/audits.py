"""Source data quality checks: conflicts, interrupted periods, late rows and orphan foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanhouse.functions.aggregates import total, has_multiple_values
from spanhouse.functions.clock import month_start, seconds_between
from spanhouse.operators.batches import batch_numbers
from spanhouse.operators.history import SnapshotSpec
from spanhouse.operators.ordered import (
    ForwardFill,
    BackwardFill,
    RunningSum,
    add_running_aggregates,
)
from spanhouse.operators.periods import build_valid_time_periods
from spanhouse.operators.skew import lookup_join
from spanhouse.session import materialize
from spanhouse.spec import END, START

# Above this many batches, one counter per batch costs more than a second shuffle.
_MAX_BATCH_COUNTERS = 32


def snapshot_conflicts(snapshots: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Find timestamps where an entity has multiple ``states``, with the ``differing`` columns."""
    keys = spec.entity, spec.time
    states = spec.usable(snapshots).groupBy(*keys, *spec.state).count()
    differing = F.concat_ws(
        ",", *(F.when(has_multiple_values(name), name) for name in spec.state)
    )
    state_counts = states.groupBy(*keys).agg(
        F.count("*").alias("states"),
        F.sum("count").alias("source_rows"),
        differing.alias("differing"),
    )
    return state_counts.filter(F.col("states") > 1)


def interrupted_periods(snapshots: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Find periods whose entity has a snapshot in another state strictly between their bounds.

    Each entity's distinct timestamps are ranked. ``interruptions`` counts the timestamps between
    a period's bounds, excluding those where its own state was the only one. The first
    interruption directly follows a snapshot of the period's state and the last directly precedes
    one, so each snapshot only needs its adjacent timestamps.
    """
    entity = spec.entity
    time = F.col(spec.time)
    state = F.struct(*spec.state)
    valid_df = spec.usable(snapshots).drop(*spec.precedence)
    is_first, is_last = (
        ~time.eqNullSafe(F.col(name)) for name in ("_time_before", "_time_after")
    )
    is_only_state = is_first & is_last
    observation = F.struct(
        time.alias("time"), F.when(is_only_state, state).alias("only_state")
    )
    ranked_df = add_running_aggregates(
        valid_df.distinct(),
        [entity],
        [spec.time, *spec.state],
        {
            "_time_before": ForwardFill(time, inclusive=False),
            "_time_after": BackwardFill(time, inclusive=False),
        },
        {
            "_number": RunningSum(is_first.cast("long")),
            "_before": ForwardFill(F.when(is_last, observation), inclusive=False),
            "_after": BackwardFill(F.when(is_first, observation), inclusive=False),
        },
        spread_like=valid_df,
    )

    def get_interruption_time(neighbour_col: str) -> Column:
        has_other_state = ~F.col(neighbour_col)["only_state"].eqNullSafe(state)
        return F.when(has_other_state, F.col(neighbour_col)["time"])

    only_state = is_only_state.cast("long")
    uninterrupted = (
        F.sum(only_state) - F.min_by(only_state, time) - F.max_by(only_state, time)
    )
    periods = build_valid_time_periods(
        ranked_df,
        [entity, *spec.state],
        spec.time,
        (F.max("_number") - F.min("_number") - 1 - uninterrupted).alias(
            "interruptions"
        ),
        F.min(get_interruption_time("_after")).alias("first_interruption"),
        F.max(get_interruption_time("_before")).alias("last_interruption"),
    )
    return periods.filter((F.col(START) < F.col(END)) & (F.col("interruptions") > 0))


def count_orphan_facts(
    facts: DataFrame, time_col: str, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Count fact rows whose ids are ``unknown`` or used ``before`` or ``after`` they are valid.

    ``lookups`` maps each foreign key column to a table with that column and one validity period
    per id.
    """
    valid_periods = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name), name, START, END, F.lit(True))
            for name, df in lookups.items()
        ),
    ).toDF("column_name", "ref_id", START, END, "_known")
    refs = facts.unpivot(time_col, list(lookups), "column_name", "ref_id").dropna(
        subset="ref_id"
    )
    joined_df = lookup_join(refs, materialize(valid_periods), ["column_name", "ref_id"])
    problem = (
        F.when(F.col("_known").isNull(), "unknown")
        .when(F.col(time_col) < F.col(START), "before")
        .when(F.col(time_col) > F.col(END), "after")
    )
    orphans = joined_df.withColumn("problem", problem).dropna(subset="problem")
    return orphans.groupBy("column_name", "ref_id", "problem").agg(
        F.count("*").alias("fact_rows")
    )


def late_rows(df: DataFrame, batch_col: str, time_col: str) -> DataFrame:
    """Per batch, count duplicates from earlier batches and new rows that are late or undated.

    A row is late if its timestamp is at or before the high watermark (``high_mark``), the latest
    timestamp in all earlier batches. An incremental load of only newer rows would miss it.
    """
    # This unpartitioned window processes only one row per batch.
    preceding = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    stats = df.groupBy(batch_col).agg(
        F.count("*").alias("batch_rows"), F.max(time_col).alias("_latest")
    )
    batches = materialize(
        stats.select(
            batch_col, "batch_rows", F.max("_latest").over(preceding).alias("high_mark")
        )
    )
    batch_ids = batch_numbers(batches, batch_col)
    first_seen_df = _get_first_seen_rows(df, batch_col, batch_ids).select(
        batch_col, time_col, "_copies"
    )
    joined_df = lookup_join(first_seen_df, batches, [batch_col], len(batch_ids))
    copies = F.col("_copies")
    is_late = F.col(time_col) <= F.col("high_mark")
    lateness = F.when(is_late, seconds_between(F.col(time_col), F.col("high_mark")))
    all_batches = joined_df.unionByName(batches, allowMissingColumns=True)
    return all_batches.groupBy(*batches.columns).agg(
        (F.col("batch_rows") - total(copies)).alias("repeated_rows"),
        total(F.when(F.col(time_col).isNull(), copies)).alias("undated_rows"),
        total(F.when(is_late, copies)).alias("late_rows"),
        F.max(lateness).alias("max_late_seconds"),
    )


def sum_superseded_by_month(
    versions: DataFrame,
    entity_col: str,
    precedence: Sequence[str],
    time_col: str,
    measure_col: str,
) -> DataFrame:
    """Compute how much superseded entity versions contribute to a measure's sum per ``month``.

    An entity's current version ranks highest by the ``precedence`` columns, which must uniquely
    identify its versions; nulls rank lowest. The ``counted``, ``current`` and ``surplus`` sums
    ignore nulls.
    """
    value = F.zeroifnull(measure_col)
    monthly_df = versions.groupBy(
        entity_col, month_start(F.col(time_col)).alias("month")
    ).agg(
        F.count("*").alias("versions"),
        F.sum(value).alias("counted"),
        F.max(F.struct(*precedence, value.alias("_value"))).alias("_best"),
    )
    # This window processes one row per entity and month, regardless of the number of versions.
    has_current = F.col("_best") == F.max("_best").over(Window.partitionBy(entity_col))
    flagged_df = monthly_df.withColumn("_current", has_current.cast("int"))
    superseded = F.col("versions") - F.col("_current")
    current_sum = F.sum(F.col("_best._value") * F.col("_current"))
    return flagged_df.groupBy("month").agg(
        F.sum("versions").alias("versions"),
        F.sum(superseded).alias("superseded_versions"),
        F.count_if(superseded > 0).alias("corrected"),
        F.sum("counted").alias("counted"),
        current_sum.alias("current"),
        (F.sum("counted") - current_sum).alias("surplus"),
    )


def _get_first_seen_rows(
    df: DataFrame, batch_col: str, batch_ids: Sequence[int]
) -> DataFrame:
    """Deduplicate rows, keeping each row's first batch and its count (``_copies``) in it."""
    value_cols = [name for name in df.columns if name != batch_col]
    first_batch = F.min(batch_col)
    if len(batch_ids) > _MAX_BATCH_COUNTERS:
        per_batch = df.groupBy(*value_cols, batch_col).agg(
            F.count("*").alias("_copies")
        )
        copies = F.min_by("_copies", batch_col).alias("_copies")
        return per_batch.groupBy(*value_cols).agg(first_batch.alias(batch_col), copies)
    counts = (
        F.when(first_batch == n, F.count_if(F.col(batch_col) == n)) for n in batch_ids
    )
    copies = F.coalesce(*counts, F.lit(0)).alias("_copies")
    return df.groupBy(*value_cols).agg(first_batch.alias(batch_col), copies)
