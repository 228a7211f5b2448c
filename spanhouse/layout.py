"""Utilities for Spark schemas that store each field's declared size and type as metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spanhouse.errors import InvalidSpec, LayoutMismatch
from spanhouse.spec import Text

SIZE_METADATA_KEY = "declared_size"
TYPE_METADATA_KEY = "declared_type"


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL so that it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a column reference, treating ``name`` as a literal identifier."""
    return F.col(quoted(name))


def is_time(data_type: DataType) -> bool:
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))


def is_text(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def is_exact_number(data_type: DataType) -> bool:
    return isinstance(data_type, (IntegralType, DecimalType))


def is_float(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def time_columns(schema: StructType) -> list[str]:
    """Return the names of the date and timestamp columns, in schema order."""
    return [field.name for field in schema if is_time(field.dataType)]


def find_field(schema: StructType, name: str) -> StructField:
    """Look up a field by case-insensitive name."""
    for field in schema:
        if field.name.lower() == name.lower():
            return field
    raise InvalidSpec(f"no column {name!r} among {', '.join(schema.names)}")


def sized_field(
    name: str,
    data_type: DataType,
    size: int | None = None,
    type_name: str | None = None,
) -> StructField:
    """Build a field with its declared size and, for strings, a type name such as ``CHAR``."""
    metadata = {
        key: value
        for key, value in ((SIZE_METADATA_KEY, size), (TYPE_METADATA_KEY, type_name))
        if value is not None
    }
    return StructField(name, data_type, metadata=metadata)


def declared_type(field: StructField) -> str | None:
    return field.metadata.get(TYPE_METADATA_KEY)


def declared_size(field: StructField) -> int | None:
    return field.metadata.get(SIZE_METADATA_KEY)


def describe(schema: StructType) -> str:
    """A layout on one line, such as ``srg_key bigint, job string(60)``."""
    parts = []
    for field in schema:
        size = declared_size(field)
        use_spark_type = declared_type(field) in (None, Text.type_name)
        type_name = (
            field.dataType.simpleString()
            if use_spark_type
            else declared_type(field).lower()
        )
        parts.append(f"{field.name} {type_name}{f'({size})' if size else ''}")
    return ", ".join(parts)


def require_same_schema(table: str, stored: StructType, offered: StructType) -> None:
    """Raise ``LayoutMismatch`` if column names, order, types or sizes differ from the table's.

    Names are case-insensitive. Declared sizes and string types are compared only when both schemas
    specify them, since tables written by other tools often lack this metadata.
    """
    if len(stored) != len(offered) or not all(map(_fields_match, stored, offered)):
        raise LayoutMismatch(
            f"{table} holds ({describe(stored)}), not ({describe(offered)})"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` with the column order, name casing and declared sizes of ``schema``."""
    return df.select(
        *(
            column(field.name).alias(field.name, metadata=field.metadata)
            for field in schema
        )
    )


def _fields_match(stored: StructField, offered: StructField) -> bool:
    sizes = {declared_size(stored), declared_size(offered)} - {None}
    type_names = {declared_type(stored), declared_type(offered)} - {None}
    return (
        stored.name.lower() == offered.name.lower()
        and stored.dataType.simpleString() == offered.dataType.simpleString()
        and len(sizes) <= 1
        and len(type_names) <= 1
    )
