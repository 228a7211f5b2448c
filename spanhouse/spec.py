"""Load specifications: the target table, its role and its columns."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum
from typing import ClassVar

from spanhouse.errors import InvalidSpec

KEY = "srg_key"
START = "start_date"
END = "end_date"
DATE_DIMENSION = "date_dimension"

MAX_PRECISION = 38
MAX_TEXT_BYTES = 4000
NAME_PATTERN = "[A-Za-z][A-Za-z0-9_]*"


def validate_identifier(name: str) -> None:
    """Raise ``InvalidSpec`` if a table or column name would need escaping."""
    if not re.fullmatch(NAME_PATTERN, name):
        raise InvalidSpec(
            f"{name!r} is not a letter followed by letters, digits or underscores"
        )


def validate_unique_names(names: Iterable[str]) -> None:
    """Raise ``InvalidSpec`` on duplicate column names, ignoring case."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise InvalidSpec(f"column names repeat: {', '.join(duplicates)}")


@dataclass(frozen=True)
class Number:
    """An exact numeric type with ``precision`` total digits and ``scale`` decimal places."""

    precision: int
    scale: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.precision <= MAX_PRECISION and 0 <= self.scale <= self.precision
        ):
            raise InvalidSpec(f"{self} is not a possible size")

    def __str__(self) -> str:
        return f"NUMBER({self.precision},{self.scale})"


@dataclass(frozen=True)
class Text:
    """Text of at most ``size`` UTF-8 bytes. Longer values are rejected, never truncated."""

    type_name: ClassVar[str] = "VARCHAR2"

    size: int = MAX_TEXT_BYTES

    def __post_init__(self) -> None:
        if not 1 <= self.size <= MAX_TEXT_BYTES:
            raise InvalidSpec(f"{self} is not a possible size")

    def __str__(self) -> str:
        return f"{self.type_name}({self.size})"


class FixedText(Text):
    """Text that is padded with spaces to exactly ``size`` UTF-8 bytes."""

    type_name = "CHAR"


class NationalText(Text):
    """Text of at most ``size`` UTF-16 code units: one for most characters, two for an emoji."""

    type_name = "NVARCHAR2"


TEXT_TYPES = {
    text_type.type_name: text_type for text_type in (Text, FixedText, NationalText)
}


@dataclass(frozen=True)
class SourceType:
    """The unchanged source type. ``size``, if set, is recorded and limits text and binary bytes."""

    size: int | None = None


ColumnType = Number | Text | SourceType


@dataclass(frozen=True)
class ColumnSpec:
    """A mapping from a source column to its target name and type."""

    source: str
    rename: str | None = None
    type: ColumnType = SourceType()

    @property
    def name(self) -> str:
        return self.source if self.rename is None else self.rename


def to_column_specs(columns: Iterable[ColumnSpec | str]) -> tuple[ColumnSpec, ...]:
    """Normalize columns to specs. A column given as a string keeps its name and type."""
    return tuple(
        ColumnSpec(column) if isinstance(column, str) else column for column in columns
    )


class Role(Enum):
    """A fact stores every source row; a dimension stores one period per attribute combination."""

    FACT = "fact"
    DIMENSION = "dimension"


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading one source into one warehouse table.

    ``sorted_keys`` assigns surrogate keys in column value order, which makes them deterministic
    at the cost of a sort. Without ``null_safe``, rows are compared with SQL ``=`` semantics, so a
    row containing a null never matches an existing row and is inserted again on every load.
    """

    table: str
    role: Role
    columns: tuple[ColumnSpec, ...]
    sorted_keys: bool = False
    null_safe: bool = True

    def __post_init__(self) -> None:
        if not self.columns:
            raise InvalidSpec(f"the load of {self.table} picks no column")
        if self.table.lower() == DATE_DIMENSION:
            raise InvalidSpec(
                f"{DATE_DIMENSION} is kept by fact loads and cannot be a target"
            )
        for name in (self.table, *(column.name for column in self.columns)):
            validate_identifier(name)

    def require_role(self, role: Role) -> None:
        if self.role is not role:
            raise InvalidSpec(f"{self.table} is not a {role.value}")

    @classmethod
    def fact(cls, table: str, *columns: ColumnSpec | str, **options: bool) -> LoadSpec:
        return cls(table, Role.FACT, to_column_specs(columns), **options)

    @classmethod
    def dimension(
        cls, table: str, *columns: ColumnSpec | str, **options: bool
    ) -> LoadSpec:
        return cls(table, Role.DIMENSION, to_column_specs(columns), **options)
