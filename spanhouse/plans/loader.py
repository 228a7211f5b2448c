"""Load one source into one warehouse table, creating the table or merging into it.

A load is first planned and then written. Planning runs all validation and materializes the new
rows, so a rejected load writes nothing. Each write is atomic, and date dimension rows are
written before the fact rows that use them. Loads only insert missing rows, so a load that was
interrupted between writes can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from spanhouse.errors import StoreError
from spanhouse.layout import time_columns
from spanhouse.operators.keys import NumberedRows
from spanhouse.plans.additions import (
    PositionedLoadSource,
    LoadSource,
    build_new_date_rows,
    get_source_days,
)
from spanhouse.session import run_concurrently
from spanhouse.sources.store import Store
from spanhouse.spec import DATE_DIMENSION, LoadSpec, Role

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: whether it created the target, and the keys of the inserted rows.

    For a fact with date columns, ``days`` holds the result for the date dimension.
    """

    table: str
    created: bool
    keys: range
    days: LoadResult | None = None

    @property
    def outcome(self) -> str:
        return "created" if self.created else "merged"

    @property
    def rows_added(self) -> int:
        return len(self.keys)


@dataclass(frozen=True)
class PendingWrite:
    """Keyed rows that are ready to append to a table, provided it is still at ``version``."""

    store: Store
    table: str
    version: int | None
    additions: NumberedRows

    def commit(
        self, write_days: Callable[[], LoadResult | None] = lambda: None
    ) -> LoadResult:
        """Append the rows, making them visible only after ``write_days`` has stored their dates."""
        result = LoadResult(self.table, self.version is None, self.additions.numbers)
        if not (result.created or result.rows_added):
            return replace(result, days=write_days())
        if self.store.version(self.table) != self.version:
            raise StoreError(
                f"{self.table} changed while the load was planned; run it again"
            )
        days_result = self.store.append_after(
            write_days, self.table, self.additions.rows
        )
        log.info("added %d rows to %s", result.rows_added, self.table)
        return replace(result, days=days_result)


@dataclass(frozen=True)
class LoadPlan:
    """The pending writes of a validated load. ``days`` is set only for a fact with date columns."""

    days: PendingWrite | None
    rows: PendingWrite

    def commit(self) -> LoadResult:
        return self.rows.commit(lambda: self.days and self.days.commit())


def plan_load(source: DataFrame, warehouse: Store, spec: LoadSpec) -> LoadPlan:
    """Validate a load and compute the rows to insert, without modifying the warehouse."""
    return plan_source_load(LoadSource(source, spec), warehouse)


def plan_source_load(load_source: LoadSource, warehouse: Store) -> LoadPlan:
    """Like ``plan_load``, for a source that is already bound to its spec."""
    table = load_source.spec.table
    date_cols = load_source.date_columns
    version = warehouse.version(table)
    existing = warehouse.find(table)
    load_source.check(existing)
    days_write, additions = run_concurrently(
        warehouse.spark,
        lambda: (
            plan_date_dimension_write(load_source.census.days, warehouse)
            if date_cols
            else None
        ),
        lambda: load_source.additions(existing),
    )
    return LoadPlan(days_write, PendingWrite(warehouse, table, version, additions))


def plan_date_dimension_write(days: DataFrame, warehouse: Store) -> PendingWrite:
    """Plan the insert of any of the distinct ``days`` missing from the date dimension."""
    version = warehouse.version(DATE_DIMENSION)
    existing = warehouse.find(DATE_DIMENSION)
    additions = build_new_date_rows(days, existing)
    return PendingWrite(warehouse, DATE_DIMENSION, version, additions)


def load(source: DataFrame, warehouse: Store, spec: LoadSpec) -> LoadResult:
    """Insert missing rows into a fact or dimension, keeping the date dimension in sync with facts.

    ``source`` is read more than once and must not change between reads; ``load_table`` ensures
    this for database sources. Raises ``LoadRefused`` without writing if validation fails.
    """
    return plan_load(source, warehouse, spec).commit()


def load_table(
    sources: Store, table: str, warehouse: Store, spec: LoadSpec
) -> LoadResult:
    """Like ``load``, but read the selected columns from a table in another store.

    Prefer this for a whole table: an initial fact load from Parquet then writes directly from
    the source files to the target, with no shuffle or intermediate copy.
    """
    source_cols = [column.source for column in spec.columns]
    if spec.role is not Role.FACT or spec.sorted_keys or warehouse.exists(spec.table):
        return load(sources.snapshot(table, source_cols), warehouse, spec)
    load_source = PositionedLoadSource(sources.located(table, source_cols), spec)
    load_source.check(None)
    fact_write = PendingWrite(warehouse, spec.table, None, load_source.additions(None))
    if not load_source.date_columns:
        return fact_write.commit()
    return fact_write.commit(
        lambda: plan_date_dimension_write(load_source.census.days, warehouse).commit()
    )


def load_days(source: DataFrame, warehouse: Store) -> LoadResult:
    """Insert new days from all of the source's date columns into the date dimension."""
    return plan_date_dimension_write(
        get_source_days(source, time_columns(source.schema)), warehouse
    ).commit()
