"""Exceptions that callers are expected to handle."""

from __future__ import annotations

from collections.abc import Mapping


class SpanhouseError(Exception):
    """Base class for all errors explicitly raised by this library."""


class LoadRefused(SpanhouseError):
    """A load was rejected before any data was written."""


class InvalidSpec(LoadRefused):
    """A load spec references unknown columns or defines an invalid table."""


class LayoutMismatch(LoadRefused):
    """The existing target table's schema differs in column names, order, types or sizes."""


class ValuesDoNotFit(LoadRefused):
    """Source values cannot be stored in their declared types and sizes."""

    def __init__(self, rows: int, counts_by_column: Mapping[str, int]):
        self.rows = rows
        self.by_column = dict(counts_by_column)
        details = ", ".join(
            f"{count} in {name}" for name, count in counts_by_column.items()
        )
        super().__init__(f"{rows} rows hold values that do not fit: {details}")


class StoreError(SpanhouseError):
    """A store could not be reached, read or written."""


class TableNotFound(StoreError):
    """The requested table does not exist in the store."""
