"""Tables that support upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.operators.matching import (
    SOURCE_COUNT,
    TARGET_COUNT,
    count_row_occurrences,
)
from spanhouse.operators.narrowing import KeyFilter
from spanhouse.sources.changes import resolve_current_rows, tombstone_column
from spanhouse.sources.parquet import LOAD, ParquetStore


class KeyedTable:
    """A merge-on-read table with one row per ``key``, where updates write only the changed rows.

    Each write atomically appends new row versions and tombstones to a change log. Reads, through
    this class or the store, return the latest version of each key. The log is compacted after
    ``compact_after`` writes to keep reads fast.
    """

    def __init__(
        self,
        store: ParquetStore,
        name: str,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self.compact_after = compact_after

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def has_tag(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self.store.has_tag(self.name, tag)

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return the current rows, applying ``key_filter`` before versions are resolved."""
        changes_df = self.changes()
        return resolve_current_rows(
            changes_df if key_filter is None else key_filter(changes_df), LOAD
        )

    def changes(self) -> DataFrame:
        """Return all row versions written since the last compaction."""
        return self.store.read_with_loads(self.name)

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self._write(df.select("*", tombstone_column(False, self.key)), tag)

    def exchange(
        self, old_df: DataFrame | None, new_df: DataFrame, tag: str | None = None
    ) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
        if old_df is None:
            self.upsert(new_df, tag)
            return
        diff_df = count_row_occurrences(new_df, old_df).filter(
            F.col(SOURCE_COUNT) != F.col(TARGET_COUNT)
        )
        tombstone = tombstone_column(F.col(SOURCE_COUNT) == 0, self.key)
        self._write(diff_df.select(*new_df.columns, tombstone), tag)

    def compact(self, tag: str | None = None) -> None:
        """Replace the change log with a snapshot of the current rows."""
        self.store.replace(
            self.name, self.read().select("*", tombstone_column(False, self.key)), tag
        )

    def _write(self, changes_df: DataFrame, tag: str | None) -> None:
        self.store.append(self.name, changes_df, tag)
        if len(self.store.loads(self.name)) >= self.compact_after:
            self.compact(tag)
