"""Literals too large to build element by element. Each is sent to the JVM in a single call."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_MAX_LITERAL_ROWS = 10_000


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def struct_array(rows: Iterable[Sequence[object]], schema: str) -> Column:
    """Build an array literal with one struct of numeric, string and boolean fields per row."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return F.from_json(F.lit(rows_json), ArrayType(struct_type))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Small inputs use a literal to avoid Python workers."""
    records = [tuple(row) for row in rows]
    if len(records) > _MAX_LITERAL_ROWS:
        return spark.createDataFrame(records, schema)
    return spark.range(0, 1, 1, 1).select(F.inline(struct_array(records, schema)))
