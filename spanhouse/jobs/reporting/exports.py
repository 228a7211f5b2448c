"""Export warehouse tables to CSV. Each job reads its output back and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.jobs.staffing import open_warehouse
from spanhouse.plans.loader import load_table
from spanhouse.session import new_scratch_path
from spanhouse.sources.csv import export_table, read_csv, read_records
from spanhouse.sources.parquet import ParquetStore
from spanhouse.spec import LoadSpec

ENTRY_FACT = LoadSpec.fact(
    "entry_fact",
    "entry_id",
    "emp_id",
    "project_id",
    "activity",
    "hours_worked",
    "bill_rate",
    "worked_at",
    "approved_at",
    "note",
)


def export_fact_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Load time entries, including free-text notes, and export the fact table as a CSV folder."""
    warehouse = open_warehouse(spark, warehouse_dir)
    table = load_table(
        ParquetStore(spark, data_dir), "time_entries", warehouse, ENTRY_FACT
    ).table
    path = export_table(
        warehouse, table, export_dir or new_scratch_path(spark, "export")
    )
    return read_csv(spark, path, warehouse.read(table).schema)


def export_dimension_csv_file(
    spark: SparkSession,
    data_dir: str,
    table: str = "roster_dim",
    export_dir: str | None = None,
) -> DataFrame:
    """Export a table to a single CSV file named after it, and return the file's records."""
    output_dir = export_dir or new_scratch_path(spark, "export")
    path = export_table(
        ParquetStore(spark, data_dir), table, output_dir, single_file=True
    )
    is_header = (F.col("line_no") == 1).alias("is_header")
    return read_records(spark, path).select("csv_record", is_header)
