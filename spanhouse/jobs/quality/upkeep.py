"""Maintenance jobs for an otherwise insert-only warehouse: schema migration and data retention."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.errors import StoreError
from spanhouse.jobs.staffing import (
    union_table_reports,
    open_warehouse,
    read,
    import_table_if_missing,
)
from spanhouse.operators.retention import (
    OWNER,
    find_inactive_owners,
    attach_owner,
    exclude_owners,
)
from spanhouse.plans.migration import Backfill, migrate_fact
from spanhouse.session import run_concurrently
from spanhouse.sources.parquet import ParquetStore
from spanhouse.spec import DATE_DIMENSION, KEY, ColumnSpec, LoadSpec, Number

# Load spec for reloading the claim fact table after its schema has been migrated.
WIDE_CLAIM_FACT = LoadSpec.fact(
    "claim_fact",
    ColumnSpec("claim_id", "claim_no"),
    ColumnSpec("emp_id", "employee_id"),
    ColumnSpec("amount", type=Number(14, 4)),
    ColumnSpec("claim_state", "status"),
    "spent_on",
    "paid_at",
    "category",
    "filed_at",
)

RETENTION_CUTOFF = datetime(2024, 1, 1)


def migrate_fact_layout(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Widen and rename claim fact columns, and backfill each claim's category and filing time."""
    warehouse = open_warehouse(spark, warehouse_dir)
    table = WIDE_CLAIM_FACT.table
    import_table_if_missing(warehouse, table, read(spark, data_dir, "claim_fact"))
    import_table_if_missing(
        warehouse, DATE_DIMENSION, read(spark, data_dir, "stored_dates")
    )
    column_changes = ColumnSpec("amount", type=Number(14, 4)), ColumnSpec(
        "claim_state", "status"
    )
    claims = read(spark, data_dir, "expense_claims")
    backfill = Backfill(claims, "claim_id", "claim_no", ("category", "filed_at"))
    migrate_fact(warehouse, table, column_changes, backfill, tag="wide-claims")
    return warehouse.read(table)


def purge_departed_employees(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Copy the tables, excluding employees last seen before the cutoff, and list the retained rows.

    Replacing a table leaves its old files behind, so the target warehouse must never have held
    the unpurged tables.
    """
    source = ParquetStore(spark, data_dir)
    target = open_warehouse(spark, warehouse_dir)
    tag = f"purged-{cutoff:%Y%m%d%H%M%S}"
    pending_tables = {
        name: df
        for name, df in _read_personal_data_tables(source).items()
        if not target.has_tag(name, tag)
    }
    if existing_tables := [name for name in pending_tables if target.exists(name)]:
        raise StoreError(
            f"erased rows would stay readable in the old files of {', '.join(existing_tables)}"
        )
    inactive_employees = find_inactive_owners(
        source.read("staff_snapshots"), "emp_id", "seen_at", cutoff
    )

    def copy_retained_rows(name: str) -> None:
        target.append(
            name,
            exclude_owners(pending_tables[name], inactive_employees).drop(OWNER),
            tag,
        )

    run_concurrently(
        spark, *(partial(copy_retained_rows, name) for name in pending_tables)
    )
    emp_id_col = F.col(OWNER).alias("emp_id")
    return union_table_reports(
        {
            name: df.select(KEY, emp_id_col)
            for name, df in _read_personal_data_tables(target).items()
        }
    )


def _read_personal_data_tables(store: ParquetStore) -> dict[str, DataFrame]:
    """Read the tables containing personal data, adding each row's employee ID as ``OWNER``."""
    roster = store.read("roster_dim").withColumn(OWNER, F.col("emp_id"))
    return {
        "roster_dim": roster,
        "claim_fact": store.read("claim_fact").withColumn(OWNER, F.col("employee_id")),
        "shift_fact": attach_owner(store.read("shift_fact"), "roster_key", roster),
    }
