"""Jobs that load the conformed date dimension shared by all fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanhouse.jobs.staffing import (
    open_warehouse,
    overwrite_table,
    read,
    import_table_if_missing,
)
from spanhouse.operators.dates import build_dense_calendar
from spanhouse.plans.loader import load_days, load_table
from spanhouse.plans.successive import added_by, is_added_by_load
from spanhouse.sources.parquet import ParquetStore
from spanhouse.spec import DATE_DIMENSION, ColumnSpec, LoadSpec, Text

PAYMENT_FACT = LoadSpec.fact(
    "payment_fact",
    "claim_id",
    "amount",
    ColumnSpec("filed_at", type=Text(9)),
    "paid_at",
)

APPROVAL_FACT = LoadSpec.fact(
    "approval_fact", "entry_id", "hours_worked", "worked_at", "approved_at"
)


def load_date_dimension_first(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the date dimension from the work and approval dates of all time entries."""
    warehouse = open_warehouse(spark, warehouse_dir)
    load_days(read(spark, data_dir, "time_entries"), warehouse)
    return warehouse.read(DATE_DIMENSION)


def load_date_dimension_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new claim dates into an existing date dimension, flagging them with ``is_new``."""
    warehouse = open_warehouse(spark, warehouse_dir)
    import_table_if_missing(
        warehouse, DATE_DIMENSION, read(spark, data_dir, "stored_dates")
    )
    result = load_days(read(spark, data_dir, "expense_claims"), warehouse)
    return warehouse.read(DATE_DIMENSION).withColumn("is_new", is_added_by_load(result))


def load_two_facts_shared_dates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load claims (1), then time entries (2), and tag each date with the load that inserted it."""
    sources = ParquetStore(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    claims_result = load_table(sources, "expense_claims", warehouse, PAYMENT_FACT)
    entries_result = load_table(sources, "time_entries", warehouse, APPROVAL_FACT)
    load_number = added_by({1: claims_result.days, 2: entries_result.days})
    return warehouse.read(DATE_DIMENSION).withColumn("added_by", load_number)


def fill_calendar_gaps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a dense calendar so that reports include dates with no activity."""
    count_columns = {"worked_at": "worked_rows", "approved_at": "approved_rows"}
    calendar_df = build_dense_calendar(
        read(spark, data_dir, "time_entries"), count_columns
    )
    return overwrite_table(calendar_df, "calendar", warehouse_dir)
