"""Helpers for building small DataFrames and comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from spanhouse.jobs.statements import (
    omits_surrogate_key,
    parse_declared_columns,
    read_job_statement,
)
from spanhouse.spec import KEY


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def second(number: float | None) -> datetime | None:
    """Return the timestamp ``number`` seconds after a base time in New York's DST gap."""
    return (
        None
        if number is None
        else datetime(2024, 3, 10, 2, 30) + timedelta(seconds=number)
    )


def bag(rows: DataFrame | Iterable[Sequence[object]]) -> Counter:
    """Return a multiset of rows. Floats compare to nine significant digits, and NaN equals NaN."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            f"{value + 0.0:.9g}" if isinstance(value, float) else value for value in row
        )
        for row in collected_rows
    )


def values(rows: DataFrame, name: str) -> list:
    return [value for (value,) in rows.select(name).collect()]


def assert_dense_keys(rows: DataFrame) -> None:
    keys = sorted(values(rows, KEY))
    assert keys == list(range(1, len(keys) + 1))


def run_duckdb_query(data_dir: Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        cursor = connection.execute(statement)
        return [name for name, *_ in cursor.description], cursor.fetchall()


def assert_matches_sql(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: Path
) -> None:
    """Assert that a job matches its reference SQL and that any keys the SQL omits are consecutive."""
    statement = read_job_statement(job)
    expected_cols, expected_rows = run_duckdb_query(data_dir, statement)
    result_df = job(spark, str(data_dir))
    assert result_df.dtypes == parse_declared_columns(statement)
    rows = result_df.collect()
    omitted_cols = [KEY] if omits_surrogate_key(statement) else []
    assert [
        name for name in result_df.columns if name not in omitted_cols
    ] == expected_cols
    assert bag([row[name] for name in expected_cols] for row in rows) == bag(
        expected_rows
    )
    if omitted_cols:
        _assert_keys_in_load_order(
            [row.asDict() for row in rows if row[KEY] is not None]
        )


def _assert_keys_in_load_order(rows: list[dict]) -> None:
    max_existing_key = max(
        (row[KEY] for row in rows if row.get("is_new") is False), default=0
    )
    new_rows = sorted(
        (row for row in rows if row.get("is_new", True)), key=lambda row: row[KEY]
    )
    assert [row[KEY] for row in new_rows] == list(
        range(max_existing_key + 1, max_existing_key + len(new_rows) + 1)
    )
    load_ids = [row.get("added_by", row.get("load_no", 0)) for row in new_rows]
    assert load_ids == sorted(load_ids)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def read_files_recursively(root_dir: str | Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(root_dir).rglob("*") if path.is_file()
    }
