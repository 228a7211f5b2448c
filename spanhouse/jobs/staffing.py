"""Staffing table definitions and helpers shared across jobs.

The input folder contains each table as ``NAME.parquet``:

- Fact sources: ``time_entries`` (logged work, with no primary key) and ``expense_claims`` (one row
  per claim, updated in place).
- Dimension sources, where each row is a snapshot taken at ``seen_at``: ``staff_snapshots``,
  ``project_snapshots``, ``dept_snapshots`` and ``roster_checks`` (observed project assignments).
- Warehouse tables from previous loads: ``roster_dim``, ``claim_fact``, ``shift_fact``
  (whose ``roster_key`` references ``roster_dim``) and the date dimension ``stored_dates``.
- ``source_columns``, the source catalog, and ``load_forms``, the load requests submitted by users.

Jobs expect nulls, duplicates, late-arriving rows, unknown IDs, implausible timestamps and cycles
in any of these tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.functions.conversion import empty_to_null
from spanhouse.operators.history import SnapshotSpec
from spanhouse.operators.periods import build_valid_time_periods
from spanhouse.sources.embedded import embedded_database
from spanhouse.sources.parquet import ParquetStore
from spanhouse.sources.store import Store
from spanhouse.spec import ColumnSpec, LoadSpec, Number

MAIN_SOURCES = ("time_entries", "expense_claims", "staff_snapshots")
SOURCES = (*MAIN_SOURCES, "project_snapshots", "roster_checks", "dept_snapshots")

# Number of the extract batch in which a source row first appeared.
BATCH_COLUMN = "batch_no"

# Data type for total hours in reports.
HOURS_TYPE = "decimal(18,2)"

# Columns that identify a member of the roster dimension.
ROSTER_NATURAL_KEY = ("emp_id", "project_id", "duty")

ROSTER_DIMENSION = LoadSpec.dimension("roster_dim", *ROSTER_NATURAL_KEY, "seen_at")

CLAIM_FACT = LoadSpec.fact(
    "claim_fact",
    ColumnSpec("claim_id", "claim_no"),
    ColumnSpec("emp_id", "employee_id"),
    ColumnSpec("amount", type=Number(12, 2)),
    "claim_state",
    "spent_on",
    "paid_at",
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ParquetStore(spark, data_dir).read(table)


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> ParquetStore:
    """Open the warehouse at ``warehouse_dir``, or an empty scratch warehouse if none is given."""
    return (
        ParquetStore(spark, warehouse_dir)
        if warehouse_dir
        else ParquetStore.scratch(spark)
    )


def open_database(
    spark: SparkSession, database: Store | None
) -> AbstractContextManager[Store]:
    """Return a context manager for ``database``, defaulting to an embedded one for dry runs."""
    return embedded_database(spark) if database is None else nullcontext(database)


def import_table_if_missing(warehouse: ParquetStore, table: str, df: DataFrame) -> None:
    """Copy a previously loaded table into the warehouse unless it already exists there."""
    if not warehouse.exists(table):
        warehouse.append(table, df)


def overwrite_table(df: DataFrame, table: str, warehouse_dir: str | None) -> DataFrame:
    """Write ``df`` to a warehouse table, replacing any existing version, and read it back."""
    warehouse = open_warehouse(df.sparkSession, warehouse_dir)
    warehouse.replace(table, df)
    return warehouse.read(table)


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding ``table_name`` as the first column."""
    labeled = (
        df.select(F.lit(table).alias("table_name"), "*")
        for table, df in reports.items()
    )
    return reduce(DataFrame.union, labeled)


def nullify_empty_strings(df: DataFrame, column_name: str) -> DataFrame:
    return df.withColumn(column_name, empty_to_null(column_name))


def employee_tracking(*tracked_columns: str) -> SnapshotSpec:
    """Build the spec for ``staff_snapshots``. The later batch takes precedence on conflict."""
    return SnapshotSpec(
        "emp_id", "seen_at", tracked_columns, precedence=(BATCH_COLUMN,)
    )


def read_roster_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster checks, converting empty ``duty`` values to null as a load does."""
    return nullify_empty_strings(read(spark, data_dir, "roster_checks"), "duty")


def compute_roster_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each roster member's validity period from current source data, as a load would."""
    return build_valid_time_periods(
        read_roster_observations(spark, data_dir), ROSTER_NATURAL_KEY, "seen_at"
    )
