"""Derive latest states and non-overlapping change histories from entity snapshots."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanhouse.functions.clock import (
    calendar_day,
    month_start,
    seconds_between,
    timestamp_ntz_literal,
)
from spanhouse.functions.comparison import all_not_null
from spanhouse.operators.ordered import (
    ForwardFill,
    BackwardFill,
    RunningSum,
    add_running_aggregates,
)
from spanhouse.operators.periods import build_valid_time_periods


@dataclass(frozen=True)
class SnapshotSpec:
    """The entity key, timestamp and state columns of a snapshot table.

    Conflicting snapshots for the same entity and timestamp are resolved by highest ``precedence``
    columns, then by highest state; nulls sort lowest. All state columns always come from the
    same snapshot. Snapshots with a null entity or timestamp are ignored.
    """

    entity: str
    time: str
    state: tuple[str, ...]
    precedence: tuple[str, ...] = ()

    @property
    def ranked_columns(self) -> tuple[str, ...]:
        return (self.time, *self.precedence, *self.state)

    def rank(self) -> Column:
        """Return a struct that orders snapshots by time, precedence and state."""
        return F.struct(*self.ranked_columns)

    def usable(self, snapshots: DataFrame) -> DataFrame:
        valid_snapshots = snapshots.filter(all_not_null(self.entity, self.time))
        return valid_snapshots.select(self.entity, *self.ranked_columns)


def sightings(snapshots: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Deduplicate snapshots, keeping the highest-ranked one per entity and timestamp."""
    top_ranked = F.max(F.struct(*spec.precedence, *spec.state)).alias("_winner")
    deduplicated = (
        spec.usable(snapshots).groupBy(spec.entity, spec.time).agg(top_ranked)
    )
    return deduplicated.select(spec.entity, spec.time, "_winner.*")


def get_latest_states(
    snapshots: DataFrame, spec: SnapshotSpec, as_of: datetime | None = None
) -> DataFrame:
    """Return each entity's latest deduplicated snapshot, at or before ``as_of`` if given."""
    candidates = spec.usable(snapshots)
    if as_of is not None:
        candidates = candidates.filter(F.col(spec.time) <= timestamp_ntz_literal(as_of))
    latest = candidates.groupBy(spec.entity).agg(F.max(spec.rank()).alias("_latest"))
    return latest.select(spec.entity, "_latest.*")


def find_restated_states(
    snapshots: DataFrame, spec: SnapshotSpec, as_of: datetime, previously_known: Column
) -> DataFrame:
    """Return entities whose state at ``as_of`` differs from that in the ``previously_known`` rows.

    ``old`` and ``new`` hold the two states as structs; ``old`` is null if the entity has no
    previously known snapshot at or before ``as_of``.
    """
    latest = (
        snapshots.filter(
            all_not_null(spec.entity)
            & (F.col(spec.time) <= timestamp_ntz_literal(as_of))
        )
        .groupBy(spec.entity)
        .agg(
            F.max(F.when(previously_known, spec.rank())).alias("old"),
            F.max(spec.rank()).alias("new"),
        )
    )
    non_state_cols = (spec.time, *spec.precedence)
    states = {side: F.col(side).dropFields(*non_state_cols) for side in ("old", "new")}
    return latest.withColumns(states).filter(~F.col("old").eqNullSafe(F.col("new")))


def change_history(snapshots: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Build an SCD Type 2 history: one version per run of an entity's snapshots with equal state.

    Unlike valid-time periods, versions never overlap: A, B, A yields three. A version is valid
    from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current version).
    """
    entity_col, time_col = spec.entity, spec.time
    state = F.struct(*spec.state)
    versioned = add_running_aggregates(
        sightings(snapshots, spec),
        [entity_col],
        [time_col],
        {
            "_state_before": ForwardFill(state, inclusive=False),
            "_next_time": BackwardFill(F.col(time_col), inclusive=False),
        },
        {
            "version_no": RunningSum(
                (~state.eqNullSafe(F.col("_state_before"))).cast("long")
            )
        },
        spread_like=spec.usable(snapshots),
    )
    versions = versioned.groupBy(entity_col, "version_no", *spec.state).agg(
        F.min(time_col).alias("valid_from"),
        F.max(time_col).alias("last_seen"),
        F.max_by("_next_time", time_col).alias("valid_to"),
        F.count("*").alias("sightings"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def time_weighted_mean(
    snapshots: DataFrame, spec: SnapshotSpec, output_col: str
) -> DataFrame:
    """Average the single state column per entity, weighted by the time until the next snapshot.

    Snapshots with a null value are ignored. An entity with only one timestamp gets that value.
    """
    (value_col,) = spec.state
    timestamp = F.col(spec.time)
    non_null = snapshots.filter(all_not_null(value_col))
    intervals = add_running_aggregates(
        sightings(non_null, spec),
        [spec.entity],
        [spec.time],
        {"_until": BackwardFill(timestamp, inclusive=False)},
        spread_like=spec.usable(non_null),
    )
    duration = seconds_between(timestamp, F.col("_until"))
    weighted_mean = F.try_divide(
        F.sum(F.col(value_col) * duration).cast("double"), F.sum(duration)
    )
    mean = F.coalesce(weighted_mean, F.max(value_col).cast("double")).alias(output_col)
    return build_valid_time_periods(
        intervals, [spec.entity], spec.time, F.count("*").alias("sightings"), mean
    )


def states_at_month_ends(
    snapshots: DataFrame, spec: SnapshotSpec, start_date: date, end_date: date
) -> DataFrame:
    """Return each entity's ``month_end`` state for the months from ``start_date`` to ``end_date``.

    An entity appears from the month of its earliest snapshot to that of its latest. Snapshots
    are first reduced to one per entity and reporting month, which bounds the window size.
    """
    first_month, last_month = (
        month_start(calendar_day(day)) for day in (start_date, end_date)
    )
    month_before = F.add_months(first_month, -1)
    month_after = F.add_months(last_month, 1)
    clamped_month = F.least(
        F.greatest(month_start(F.col(spec.time)), month_before), month_after
    )
    monthly = (
        spec.usable(snapshots)
        .groupBy(spec.entity, clamped_month.alias("_month"))
        .agg(F.max(spec.rank()).alias("_latest"))
    )
    next_month = F.lead("_month").over(
        Window.partitionBy(spec.entity).orderBy("_month")
    )
    month_ranges = monthly.withColumns(
        {
            "_from": F.greatest("_month", first_month),
            "_to": F.least(
                F.coalesce(F.add_months(next_month, -1), "_month"), last_month
            ),
        }
    )
    months = F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))
    filled = month_ranges.filter(F.col("_from") <= F.col("_to")).withColumn(
        "_month", F.explode(months)
    )
    state_cols = (f"_latest.{name}" for name in spec.state)
    return filled.select(
        F.last_day("_month").alias("month_end"), spec.entity, *state_cols
    )
