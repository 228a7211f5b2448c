"""Select, rename, cast and resize columns, and validate values against their target types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from spanhouse.errors import InvalidSpec, ValuesDoNotFit
from spanhouse.functions.conversion import (
    FLOAT_DECIMAL_TYPE,
    empty_to_null,
    is_number,
    to_number,
    to_text,
)
from spanhouse.layout import (
    column,
    declared_size,
    declared_type,
    find_field,
    is_exact_number,
    is_float,
    is_text,
    is_time,
    sized_field,
)
from spanhouse.spec import (
    ColumnSpec,
    ColumnType,
    FixedText,
    NationalText,
    Number,
    Text,
    to_column_specs,
    validate_unique_names,
)

NOT_A_NUMBER = "not_a_number"
OVERFLOW = "overflow"
TOO_LONG = "too_long"

# Maximum number of decimal digits for each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_SHORT_DATE_BYTES = len("05-MAY-24")


@dataclass(frozen=True)
class Conversion:
    """The conversion of one source column to one target column.

    ``problems`` maps each violation type to the predicate that detects it. It is empty when
    every value of the source type fits the target, so such columns skip validation.
    """

    field: StructField
    value: Column
    problems: Mapping[str, Column]

    @property
    def misfit(self) -> Column:
        return reduce(or_, self.problems.values())

    @property
    def checked_value(self) -> Column:
        """The converted value, which fails the query when it evaluates an invalid input."""
        if not self.problems:
            return self.value
        error = F.raise_error(f"a value does not fit the column {self.field.name}")
        return F.when(self.misfit, error).otherwise(self.value)


def resolve_conversions(
    schema: StructType, columns: Iterable[ColumnSpec | str]
) -> list[Conversion]:
    """Resolve column specs against the source schema."""
    return [
        _resolve_conversion(find_field(schema, spec.source), spec)
        for spec in to_column_specs(columns)
    ]


def apply_mapping(df: DataFrame, conversions: Sequence[Conversion]) -> DataFrame:
    """Apply the conversions in a single projection. Assumes all values are valid."""
    return df.select(*(_alias_as_field(conv.value, conv.field) for conv in conversions))


def validate_values(df: DataFrame, conversions: Sequence[Conversion]) -> None:
    """Raise ``ValuesDoNotFit`` unless every value converts to and fits its target type.

    Reads only the columns that can contain violations, and shuffles no rows.
    """
    checks = violation_checks(conversions)
    if checks:
        raise_on_violations(
            conversions, df.filter(checks[0]).agg(*map(F.count_if, checks)).first()
        )


def violation_checks(conversions: Sequence[Conversion]) -> list[Column]:
    """Return a row-level violation predicate, followed by one per column that needs validation."""
    checks = [conv.misfit for conv in conversions if conv.problems]
    return [reduce(or_, checks), *checks] if checks else []


def raise_on_violations(
    conversions: Sequence[Conversion], counts: Sequence[int | None]
) -> None:
    """Raise ``ValuesDoNotFit`` if any of the row counts for ``violation_checks`` is nonzero."""
    if any(counts):
        names = (conv.field.name for conv in conversions if conv.problems)
        raise ValuesDoNotFit(
            counts[0], {name: n for name, n in zip(names, counts[1:]) if n}
        )


def text_length(text: Column, text_type: Text) -> Column:
    """Return the length in UTF-16 code units for ``NationalText``, otherwise in bytes."""
    if isinstance(text_type, NationalText):
        return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)
    return F.octet_length(text)


def violation_reason(conversions: Sequence[Conversion]) -> Column:
    """Return the first violation type that applies to a row, or null if the row is valid."""
    reasons = [
        F.when(conv.problems[violation], violation)
        for violation in (NOT_A_NUMBER, OVERFLOW, TOO_LONG)
        for conv in conversions
        if violation in conv.problems
    ]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def map_columns(df: DataFrame, columns: Iterable[ColumnSpec | str]) -> DataFrame:
    """Lazily select, rename, cast and resize columns. Invalid values fail when evaluated."""
    conversions = resolve_conversions(df.schema, columns)
    validate_unique_names(conv.field.name for conv in conversions)
    return df.select(
        *(_alias_as_field(conv.checked_value, conv.field) for conv in conversions)
    )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, preserving their order in the schema."""
    selected = {find_field(df.schema, name).name for name in names}
    return df.select(*(column(name) for name in df.columns if name in selected))


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that two of them can swap names."""
    resolved_renames = {
        find_field(df.schema, old).name: new for old, new in renames.items()
    }
    new_names = [resolved_renames.get(name, name) for name in df.columns]
    validate_unique_names(new_names)
    return df.toDF(*new_names)


def resize_columns(df: DataFrame, types: Mapping[str, ColumnType]) -> DataFrame:
    """Change the type or size of the given columns, leaving the others unchanged."""
    specs = [ColumnSpec(name, type=target) for name, target in types.items()]
    converted = {
        conv.field.name.lower(): _alias_as_field(conv.checked_value, conv.field)
        for conv in resolve_conversions(df.schema, specs)
    }
    return df.select(
        *(converted.get(name.lower(), column(name)) for name in df.columns)
    )


def cast_number(df: DataFrame, name: str, precision: int, scale: int = 0) -> DataFrame:
    """Cast a numeric or text column to decimal, rounding half away from zero."""
    return resize_columns(df, {name: Number(precision, scale)})


def cast_text(df: DataFrame, *names: str) -> DataFrame:
    """Cast numeric or date columns to text, such as ``17``, ``.5`` and ``05-MAY-24``."""
    return resize_columns(df, dict.fromkeys(names, Text()))


def _alias_as_field(value: Column, field: StructField) -> Column:
    return value.alias(field.name, metadata=field.metadata)


def _resolve_conversion(source: StructField, spec: ColumnSpec) -> Conversion:
    if isinstance(spec.type, Number):
        return _number_conversion(source, spec.name, spec.type)
    if isinstance(spec.type, Text):
        return _text_conversion(source, spec.name, spec.type)
    raw = column(source.name)
    source_type = source.dataType
    size = spec.type.size
    field = sized_field(
        spec.name, source_type, size or declared_size(source), declared_type(source)
    )
    has_length = is_text(source_type) or isinstance(source_type, BinaryType)
    checks = {TOO_LONG: F.octet_length(raw) > size} if size and has_length else {}
    return Conversion(
        field, empty_to_null(raw) if is_text(source_type) else raw, checks
    )


def _number_conversion(source: StructField, name: str, target: Number) -> Conversion:
    raw = column(source.name)
    source_type = source.dataType
    value = to_number(raw, source_type, target.precision, target.scale)
    if is_text(source_type):
        is_numeric = is_number(raw)
        checks = {
            NOT_A_NUMBER: (raw != "") & ~is_numeric,
            OVERFLOW: is_numeric & value.isNull(),
        }
    elif is_float(source_type):
        checks = {
            NOT_A_NUMBER: F.isnan(raw),
            OVERFLOW: raw.isNotNull() & value.isNull(),
        }
    elif is_exact_number(source_type):
        integer_digits, scale = _max_digits(source_type)
        carry = 1 if scale > target.scale else 0
        always_fits = integer_digits + carry <= target.precision - target.scale
        checks = {} if always_fits else {OVERFLOW: raw.isNotNull() & value.isNull()}
    else:
        raise InvalidSpec(
            f"{source.name} is a {source_type.simpleString()} and cannot become {target}"
        )
    field = sized_field(name, DecimalType(target.precision, target.scale))
    return Conversion(field, value, checks)


def _text_conversion(source: StructField, name: str, target: Text) -> Conversion:
    raw = column(source.name)
    source_type = source.dataType
    value = to_text(raw, source_type)
    if is_exact_number(source_type) or is_float(source_type):
        digits = sum(
            _max_digits(FLOAT_DECIMAL_TYPE if is_float(source_type) else source_type)
        )
        always_fits = digits + len("-.") <= target.size
    else:
        always_fits = is_time(source_type) and _SHORT_DATE_BYTES <= target.size
    checks = {} if always_fits else {TOO_LONG: text_length(value, target) > target.size}
    if is_float(source_type):
        checks |= {
            NOT_A_NUMBER: F.isnan(raw),
            OVERFLOW: raw.isNotNull() & value.isNull(),
        }
    if isinstance(target, FixedText):
        value = F.concat(
            value, F.repeat(F.lit(" "), target.size - F.octet_length(value))
        )
    field = sized_field(name, StringType(), target.size, target.type_name)
    return Conversion(field, value, checks)


def _max_digits(data_type: DataType) -> tuple[int, int]:
    """Return the maximum number of integer and fractional digits of an exact numeric type."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return _INTEGER_DIGITS[data_type], 0
