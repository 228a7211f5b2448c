"""Idempotent streaming loads into insert-only tables. Replays skip rows that already exist."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanhouse.layout import column, time_columns
from spanhouse.operators.matching import find_new_distinct_rows
from spanhouse.operators.narrowing import build_key_filter
from spanhouse.plans.additions import LoadSource
from spanhouse.plans.loader import load_days, plan_source_load
from spanhouse.sources.store import Store
from spanhouse.spec import KEY, LoadSpec, Role
from spanhouse.streaming.arrivals import Schedule


class _SourceBatch(LoadSource):
    """A source micro-batch, deduplicated so that results do not depend on batch boundaries."""

    def __init__(self, batch_df: DataFrame, spec: LoadSpec, known_key: int | None):
        super().__init__(batch_df, spec)
        self.known_key = known_key

    def last_key(self, existing_df: DataFrame | None) -> int:
        """Return the highest key, using the previous batch's high-water mark to skip older files."""
        if existing_df is None or self.known_key is None:
            return super().last_key(existing_df)
        return max(
            self.known_key,
            super().last_key(existing_df.filter(F.col(KEY) > self.known_key)),
        )

    def unseen_rows(
        self, existing_df: DataFrame | None, existing_count: int
    ) -> DataFrame:
        batch_df = self.rows()
        if existing_df is None:
            return batch_df.distinct()
        return find_new_distinct_rows(
            batch_df, build_key_filter(batch_df, batch_df.columns)(existing_df)
        )


def stream_fact(
    stream: DataFrame, warehouse: Store, spec: LoadSpec, schedule: Schedule
) -> StreamingQuery:
    """Append new distinct rows to a fact table and keep the date dimension in sync.

    A value that does not fit its column fails the query before any of its batch is written.
    """
    spec.require_role(Role.FACT)
    known_key = None

    def process_batch(batch_df: DataFrame, _batch_tag: str) -> None:
        nonlocal known_key
        known_key = (
            plan_source_load(_SourceBatch(batch_df, spec, known_key), warehouse)
            .commit()
            .keys.stop
            - 1
        )

    return schedule.start(stream, process_batch)


def stream_days(
    streams: Sequence[DataFrame], warehouse: Store, schedule: Schedule
) -> StreamingQuery:
    """Populate the date dimension from all date columns of the given streams.

    The streams are unioned into one query so that the dimension has a single writer.
    """

    def extract_dates(stream: DataFrame) -> DataFrame:
        date_cols = (column(name).cast("date") for name in time_columns(stream.schema))
        return stream.select(F.explode(F.array(*date_cols)).alias("day"))

    def process_batch(batch_df: DataFrame, _batch_tag: str) -> None:
        load_days(batch_df, warehouse)

    return schedule.start(
        reduce(DataFrame.union, map(extract_dates, streams)), process_batch
    )
