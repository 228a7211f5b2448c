"""Table and column metadata for a store, using the same type names as load forms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from spanhouse.functions.literals import create_local_df, struct_array
from spanhouse.layout import (
    column,
    declared_size,
    declared_type,
    is_exact_number,
    is_float,
    is_text,
    is_time,
)
from spanhouse.sources.store import Store

NUMBER = "NUMBER"
TEXT = "VARCHAR2"
DATE = "DATE"
FLOAT = "FLOAT"

CATALOG_SCHEMA = "table_name string, column_name string, column_no int, data_type string, data_length int"

# Database storage size in bytes for these types, regardless of the value.
_FIXED_LENGTHS = {NUMBER: 22, FLOAT: 22, DATE: 7}


def type_name(field: StructField) -> str:
    """Return a column's type name as used in load forms."""
    type_checks = (
        (is_exact_number, NUMBER),
        (is_text, TEXT),
        (is_time, DATE),
        (is_float, FLOAT),
    )
    matches = (name for predicate, name in type_checks if predicate(field.dataType))
    return declared_type(field) or next(matches, field.dataType.typeName().upper())


def known_column_length(field: StructField) -> int | None:
    """Return the fixed length of a column's type or its declared size, if it has either."""
    return _FIXED_LENGTHS.get(type_name(field)) or declared_size(field)


def infer_text_length(data_type: Column, max_bytes: Column) -> Column:
    """Infer an unsized text column's length from its longest value, with a minimum of 1."""
    return F.when(data_type == TEXT, F.greatest(max_bytes, F.lit(1)))


def type_label(type_col: str = "data_type") -> Column:
    """Format a catalog row's type as DDL, such as ``VARCHAR2(30)``. ``DATE`` has no size."""
    size_suffix = F.when(
        F.col(type_col) != DATE, F.concat(F.lit("("), "data_length", F.lit(")"))
    )
    return F.concat_ws("", type_col, size_suffix)


def describe_tables(store: Store) -> DataFrame:
    """Return one row per column of each table, using only the schemas."""
    columns = [
        row
        for table in store.tables()
        for row in _describe_columns(table, store.read(table))
    ]
    return create_local_df(store.spark, columns, CATALOG_SCHEMA)


def build_catalog(store: Store) -> DataFrame:
    """Like ``describe_tables``, but infer missing text lengths and add a ``type_length`` column.

    Only text columns without a declared size are read, in one scan per table.
    """
    table_dfs = (
        _measure_text_lengths(table, store.read(table)) for table in store.tables()
    )
    catalog_df = reduce(
        DataFrame.union, table_dfs, create_local_df(store.spark, [], CATALOG_SCHEMA)
    )
    return catalog_df.withColumn("type_length", type_label())


def _describe_columns(table: str, df: DataFrame) -> list[tuple]:
    return [
        (
            table.upper(),
            field.name.upper(),
            ordinal,
            type_name(field),
            known_column_length(field),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]


def _measure_text_lengths(table: str, df: DataFrame) -> DataFrame:
    unsized_mask = [
        is_text(field.dataType) and not known_column_length(field)
        for field in df.schema
    ]
    if not any(unsized_mask):
        return create_local_df(
            df.sparkSession, _describe_columns(table, df), CATALOG_SCHEMA
        )
    max_lengths = (
        F.max(F.octet_length(column(name))) if is_unsized else F.lit(0)
        for name, is_unsized in zip(df.columns, unsized_mask)
    )
    column_metadata = F.inline(
        struct_array(_describe_columns(table, df), CATALOG_SCHEMA)
    )
    catalog_df = df.agg(F.array(*max_lengths).alias("_longest")).select(
        "_longest", column_metadata
    )
    inferred_length = infer_text_length(
        F.col("data_type"), F.col("_longest")[F.col("column_no") - 1]
    )
    return catalog_df.withColumn(
        "data_length", F.coalesce("data_length", inferred_length)
    ).drop("_longest")
