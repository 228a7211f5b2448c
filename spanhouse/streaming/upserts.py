"""Streaming upserts into keyed tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanhouse.functions.comparison import all_not_null
from spanhouse.layout import time_columns
from spanhouse.operators.history import SnapshotSpec
from spanhouse.operators.keys import last_key, add_surrogate_keys
from spanhouse.operators.mapping import map_columns
from spanhouse.operators.narrowing import build_key_filter
from spanhouse.operators.periods import bounding_periods, merge_periods
from spanhouse.plans.additions import LoadSource
from spanhouse.session import materialize
from spanhouse.sources.keyed import KeyedTable
from spanhouse.sources.parquet import ParquetStore
from spanhouse.spec import END, KEY, START, LoadSpec, Role
from spanhouse.streaming.arrivals import Schedule


class StreamingTable(ABC):
    """A keyed table that merges each micro-batch exactly once.

    The batch tag is committed atomically with the changes, so a batch that Spark replays after a
    restart is detected and skipped. As in every load, empty strings are converted to null.
    """

    def __init__(self, table: KeyedTable, group_cols: Sequence[str]):
        self.table = table
        self.group = list(group_cols)

    def follow(self, stream: DataFrame, schedule: Schedule) -> StreamingQuery:
        return schedule.start(stream, self.merge)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, batch_df: DataFrame, batch_tag: str) -> None:
        if self.table.has_tag(batch_tag):
            return
        batch_df = map_columns(batch_df, batch_df.columns)
        existing_df = None
        if self.table.exists():
            existing_df = materialize(
                self.table.read(build_key_filter(batch_df, self.group))
            )
        self.table.exchange(existing_df, self.revise(existing_df, batch_df), batch_tag)

    @abstractmethod
    def revise(self, existing_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        """Return the replacement for ``existing_df``, which holds all rows of the affected groups."""


class StreamingDimension(StreamingTable):
    """A valid-time dimension with one row per member. Keys stay stable as periods are extended."""

    def __init__(
        self,
        warehouse: ParquetStore,
        table_name: str,
        attributes: Sequence[str],
        time_col: str,
    ):
        super().__init__(KeyedTable(warehouse, table_name, attributes), attributes)
        self.time = time_col

    def revise(self, existing_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        instants_df = _to_instant_periods(batch_df, self.group, self.time)
        if existing_df is None:
            return add_surrogate_keys(bounding_periods(instants_df, self.group))
        combined_df = existing_df.unionByName(instants_df, allowMissingColumns=True)
        members_df = materialize(
            bounding_periods(combined_df, self.group, F.max(KEY).alias(KEY))
        )
        new_members_df = members_df.filter(F.col(KEY).isNull()).drop(KEY)
        max_key = last_key(self.table.changes())
        return add_surrogate_keys(new_members_df, after=max_key).unionByName(
            members_df.filter(all_not_null(KEY))
        )


class StreamingLatestState(StreamingTable):
    """A table of each entity's latest snapshot and ``first_seen`` timestamp.

    Precedence columns are also stored so that late rows can be ranked against the existing row.
    """

    def __init__(
        self, warehouse: ParquetStore, table_name: str, snapshot_spec: SnapshotSpec
    ):
        super().__init__(
            KeyedTable(warehouse, table_name, [snapshot_spec.entity]),
            [snapshot_spec.entity],
        )
        self.tracking = snapshot_spec

    def revise(self, existing_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        snapshot_spec = self.tracking
        snapshots_df = snapshot_spec.usable(batch_df).withColumn(
            "first_seen", F.col(snapshot_spec.time)
        )
        if existing_df is not None:
            snapshots_df = snapshots_df.unionByName(existing_df)
        latest_df = snapshots_df.groupBy(snapshot_spec.entity).agg(
            F.min("first_seen").alias("first_seen"),
            F.max(snapshot_spec.rank()).alias("_latest"),
        )
        return latest_df.select(snapshot_spec.entity, "first_seen", "_latest.*")


class StreamingSessions(StreamingTable):
    """A table of sessions per member, split on inactivity gaps longer than ``max_gap``.

    A late row may extend a session or merge two. ``point_rows`` is the row count per session.
    """

    def __init__(
        self,
        warehouse: ParquetStore,
        table_name: str,
        attributes: Sequence[str],
        time_col: str,
        max_gap: timedelta,
    ):
        super().__init__(
            KeyedTable(warehouse, table_name, [*attributes, START]), attributes
        )
        self.time = time_col
        self.max_gap = max_gap

    def revise(self, existing_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        periods_df = _to_instant_periods(batch_df, self.group, self.time).withColumn(
            "point_rows", F.lit(1)
        )
        if existing_df is not None:
            periods_df = periods_df.unionByName(existing_df)
        return merge_periods(periods_df, self.group, "point_rows", self.max_gap).drop(
            "gap_seconds"
        )


def stream_dimension(
    stream: DataFrame, warehouse: ParquetStore, spec: LoadSpec, schedule: Schedule
) -> StreamingQuery:
    """Maintain a ``StreamingDimension`` using the columns, names and types from a load spec."""
    spec.require_role(Role.DIMENSION)
    layout = LoadSource(stream, spec).layout
    events_df = map_columns(stream, spec.columns)
    (time_col,) = time_columns(events_df.schema)
    attributes = [name for name in layout.names if name not in (KEY, START, END)]
    return StreamingDimension(warehouse, spec.table, attributes, time_col).follow(
        events_df, schedule
    )


def _to_instant_periods(
    events_df: DataFrame, attributes: Sequence[str], time_col: str
) -> DataFrame:
    """Convert each event to a period that starts and ends at its timestamp."""
    return events_df.select(
        *attributes, F.col(time_col).alias(START), F.col(time_col).alias(END)
    )
