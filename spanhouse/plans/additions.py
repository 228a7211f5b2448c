"""Compute new rows and surrogate keys for a fact, a valid-time dimension or the date dimension.

Every load is insert-only: existing rows are never updated or deleted. The ``build`` and ``merge``
functions return the resulting table as a DataFrame, with keys assigned in column value order;
``spanhouse.plans.loader`` writes the same new rows to a store.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spanhouse.errors import InvalidSpec
from spanhouse.functions.calendar import calendar_columns
from spanhouse.layout import (
    find_field,
    is_time,
    require_same_schema,
    sized_field,
    conform_to_schema,
)
from spanhouse.operators.census import SourceStats, collect_source_stats
from spanhouse.operators.dates import (
    DATE_DIMENSION_SCHEMA,
    DAY,
    distinct_days,
    find_new_days,
)
from spanhouse.operators.keys import (
    NumberedRows,
    last_key,
    number_by_position,
    number_rows,
)
from spanhouse.operators.mapping import (
    Conversion,
    resolve_conversions,
    apply_mapping,
    raise_on_violations,
    validate_values,
)
from spanhouse.operators.matching import SOURCE_COUNT, find_new_periods, count_new_rows
from spanhouse.operators.narrowing import build_key_filter
from spanhouse.operators.periods import build_valid_time_periods
from spanhouse.spec import (
    DATE_DIMENSION,
    END,
    KEY,
    START,
    ColumnSpec,
    LoadSpec,
    Role,
    validate_unique_names,
)

# Prefilter a fact table before matching if it has at least this many times the source's rows.
_SIZE_RATIO_THRESHOLD = 2


class LoadSource:
    """A source DataFrame bound to a load spec. Construction reads no data."""

    def __init__(self, source: DataFrame, spec: LoadSpec):
        self.source = source
        self.spec = spec
        self.mapping = resolve_conversions(source.schema, spec.columns)
        self.layout = _target_schema(self.mapping, spec.role)

    @property
    def date_columns(self) -> list[str]:
        """A fact's selected date columns, which feed the date dimension even if they are cast."""
        if self.spec.role is not Role.FACT:
            return []
        selected = (
            find_field(self.source.schema, column.source)
            for column in self.spec.columns
        )
        return [field.name for field in selected if is_time(field.dataType)]

    @cached_property
    def census(self) -> SourceStats:
        """Source statistics, collected in a fact load's only source scan besides the write."""
        return collect_source_stats(self.source, self.mapping, self.date_columns)

    def check(self, existing: DataFrame | None) -> None:
        """Reject the load if the existing schema differs or a value does not fit its type."""
        if existing is not None:
            require_same_schema(self.spec.table, existing.schema, self.layout)
        if self.spec.role is Role.FACT:
            raise_on_violations(self.mapping, self.census.misfits)
        else:
            validate_values(self.source, self.mapping)

    def rows(self) -> DataFrame:
        """Return converted fact rows or dimension periods. Values are converted before grouping."""
        if self.spec.role is Role.FACT:
            return apply_mapping(self.source, self.mapping)
        names = [
            START if is_time(f.dataType) else f.name for f in _fields(self.mapping)
        ]
        mapped = apply_mapping(self.source, self.mapping).toDF(*names)
        periods = build_valid_time_periods(
            mapped, [name for name in names if name != START], START
        )
        return periods.select(*self.layout.names[1:])

    def unseen_rows(self, existing: DataFrame | None, existing_count: int) -> DataFrame:
        """Return source rows missing from the target, which has about ``existing_count`` rows.

        A fact merge returns duplicate counts in an extra column. If the source is small relative
        to the fact table, the table is first filtered to rows that could match.
        """
        incoming = self.rows()
        if existing is None:
            return incoming
        if self.spec.role is Role.DIMENSION:
            return find_new_periods(incoming, existing, null_safe=self.spec.null_safe)
        if existing_count >= _SIZE_RATIO_THRESHOLD * self.census.rows:
            existing = build_key_filter(incoming, incoming.columns)(existing)
        return count_new_rows(incoming, existing, self.spec.null_safe)

    def last_key(self, existing: DataFrame | None) -> int:
        return last_key(existing)

    def additions(self, existing: DataFrame | None) -> NumberedRows:
        """Return new rows in the target schema, with surrogate keys after the current maximum."""
        max_key = self.last_key(existing)
        new_rows = self.unseen_rows(existing, max_key)
        order_cols = self.layout.names[1:] if self.spec.sorted_keys else ()
        count_col = SOURCE_COUNT if SOURCE_COUNT in new_rows.columns else None
        numbered = number_rows(new_rows, KEY, order_cols, max_key, count_col)
        return replace(numbered, rows=conform_to_schema(numbered.rows, self.layout))


class PositionedLoadSource(LoadSource):
    """A source with each row's part and position, so an initial fact load needs no shuffle."""

    def __init__(self, source: DataFrame, spec: LoadSpec):
        spec.require_role(Role.FACT)
        super().__init__(source, spec)

    def additions(self, existing: DataFrame | None) -> NumberedRows:
        if existing is not None:
            return super().additions(existing)
        numbered = number_by_position(
            self.source, "_number", self.census.parts, self.census.part_count
        )
        keyed = numbered.select(
            "_number", *(conversion.value for conversion in self.mapping)
        )
        new_rows = conform_to_schema(keyed.toDF(*self.layout.names), self.layout)
        return NumberedRows(new_rows, range(1, self.census.rows + 1))


def get_source_days(source: DataFrame, time_columns: Sequence[str]) -> DataFrame:
    """Return the distinct days in ``time_columns``. At least one column is required."""
    if not time_columns:
        raise InvalidSpec("the source has no date column to take days from")
    return distinct_days(source, time_columns)


def build_new_date_rows(days: DataFrame, existing: DataFrame | None) -> NumberedRows:
    """Build rows for the distinct days missing from the date dimension, keyed in date order."""
    schema = DATE_DIMENSION_SCHEMA
    if existing is not None:
        # A pre-existing date dimension may declare its own column sizes.
        unsized = StructType(
            [sized_field(field.name, field.dataType) for field in schema]
        )
        require_same_schema(DATE_DIMENSION, existing.schema, unsized)
        days, schema = find_new_days(days, existing), existing.schema
    numbered = number_rows(days, KEY, [DAY], last_key(existing))
    calendar_df = numbered.rows.select(KEY, *calendar_columns(F.col(DAY)))
    return replace(numbered, rows=conform_to_schema(calendar_df, schema))


def build_fact(source: DataFrame, columns: Iterable[ColumnSpec | str]) -> DataFrame:
    """Build a fact table by converting and keying every source row, including duplicates."""
    return _apply_load(source, LoadSpec.fact("fact", *columns, sorted_keys=True), None)


def merge_fact(
    source: DataFrame,
    fact: DataFrame,
    columns: Iterable[ColumnSpec | str],
    null_safe: bool = True,
) -> DataFrame:
    """Append missing source rows to ``fact``. A changed row is inserted and the old row is kept."""
    spec = LoadSpec.fact("fact", *columns, sorted_keys=True, null_safe=null_safe)
    return _apply_load(source, spec, fact)


def build_dimension(
    source: DataFrame, columns: Iterable[ColumnSpec | str]
) -> DataFrame:
    """Build a valid-time dimension, replacing the single date column with period bounds."""
    return _apply_load(
        source, LoadSpec.dimension("dimension", *columns, sorted_keys=True), None
    )


def merge_dimension(
    source: DataFrame,
    dimension: DataFrame,
    columns: Iterable[ColumnSpec | str],
    null_safe: bool = True,
) -> DataFrame:
    """Append missing periods. An extended period is inserted and the shorter one is kept."""
    spec = LoadSpec.dimension(
        "dimension", *columns, sorted_keys=True, null_safe=null_safe
    )
    return _apply_load(source, spec, dimension)


def build_date_dimension(source: DataFrame, time_columns: Sequence[str]) -> DataFrame:
    """Build a date dimension with one row per distinct day in ``time_columns``."""
    return build_new_date_rows(get_source_days(source, time_columns), None).rows


def merge_date_dimension(
    source: DataFrame, date_dimension: DataFrame, time_columns: Sequence[str]
) -> DataFrame:
    """Append missing source days to ``date_dimension``."""
    additions = build_new_date_rows(
        get_source_days(source, time_columns), date_dimension
    )
    return date_dimension.unionByName(additions.rows)


def _apply_load(
    source: DataFrame, spec: LoadSpec, existing: DataFrame | None
) -> DataFrame:
    load_source = LoadSource(source, spec)
    load_source.check(existing)
    new_rows = load_source.additions(existing).rows
    return new_rows if existing is None else existing.unionByName(new_rows)


def _fields(mapping: Sequence[Conversion]) -> list[StructField]:
    return [conversion.field for conversion in mapping]


def _target_schema(mapping: Sequence[Conversion], role: Role) -> StructType:
    fields = _fields(mapping)
    if role is Role.DIMENSION:
        date_indices = [
            index for index, field in enumerate(fields) if is_time(field.dataType)
        ]
        if len(date_indices) != 1 or len(fields) == 1:
            raise InvalidSpec(
                "a dimension needs exactly one date and at least one attribute"
            )
        (pos,) = date_indices
        fields[pos : pos + 1] = [
            sized_field(name, fields[pos].dataType) for name in (START, END)
        ]
    schema = StructType([sized_field(KEY, LongType()), *fields])
    validate_unique_names(schema.names)
    return schema
