"""The storage interface that loads use for source and warehouse tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from spanhouse.operators.keys import add_row_positions
from spanhouse.operators.mapping import select_columns

Result = TypeVar("Result")


class Store(ABC):
    """A collection of tables with case-insensitive names. Assumes a single writer per table."""

    spark: SparkSession

    @abstractmethod
    def tables(self) -> list[str]:
        """Return all table names, lowercased and sorted."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of a table using its stored schema."""

    @abstractmethod
    def append(self, table: str, rows: DataFrame) -> None:
        """Atomically append ``rows``, creating the table if it does not exist.

        The write is rejected if the schema does not match the table's.
        """

    def append_after(
        self, prerequisite: Callable[[], Result], table: str, rows: DataFrame
    ) -> Result:
        """Like ``append``, but commit only once ``prerequisite`` succeeds; return its result."""
        result = prerequisite()
        self.append(table, rows)
        return result

    def exists(self, table: str) -> bool:
        return table.lower() in self.tables()

    def find(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(table) if self.exists(table) else None

    def version(self, table: str) -> int | None:
        """Return a number that changes whenever rows are added, or None for a missing table."""
        return self.read(table).count() if self.exists(table) else None

    def snapshot(self, table: str, columns: Iterable[str]) -> DataFrame:
        """Return a snapshot of the given columns that is stable across repeated reads."""
        return select_columns(self.read(table), columns)

    def located(self, table: str, columns: Iterable[str]) -> DataFrame:
        """Return a snapshot with each row's partition and position, for numbering rows in place."""
        return add_row_positions(select_columns(self.read(table), columns))
