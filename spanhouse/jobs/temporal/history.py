"""Build and query the change history of employees, projects and claims."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.functions.aggregates import total
from spanhouse.jobs.staffing import (
    BATCH_COLUMN,
    employee_tracking,
    open_warehouse,
    overwrite_table,
    read,
    nullify_empty_strings,
)
from spanhouse.operators.batches import batch_numbers, in_first_batch
from spanhouse.operators.history import (
    SnapshotSpec,
    change_history,
    find_restated_states,
    states_at_month_ends,
    time_weighted_mean,
)
from spanhouse.operators.reports import get_latest_versions
from spanhouse.plans.history import HistoryTable


def build_change_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 employee history that tracks department and job title changes."""
    snapshots = nullify_empty_strings(
        read(spark, data_dir, "staff_snapshots"), "job_title"
    )
    history = change_history(snapshots, employee_tracking("dept_id", "job_title"))
    return overwrite_table(history.drop("sightings"), "staff_history", warehouse_dir)


def upsert_change_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the project phase history one batch at a time, handling late-arriving rows."""
    snapshots = nullify_empty_strings(
        read(spark, data_dir, "project_snapshots"), "phase"
    )
    snapshot_spec = SnapshotSpec(
        "project_id", "seen_at", ("phase",), precedence=(BATCH_COLUMN,)
    )
    history = HistoryTable(
        open_warehouse(spark, warehouse_dir), "phase_history", snapshot_spec
    )
    for batch_number in batch_numbers(snapshots, BATCH_COLUMN) or [0]:
        history.apply(snapshots.filter(F.col(BATCH_COLUMN) == batch_number))
    return history.read()


def month_end_snapshot(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 1, 31),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Report headcount and payroll per department at each month end, from the last known states."""
    snapshots = read(spark, data_dir, "staff_snapshots")
    states = states_at_month_ends(
        snapshots, employee_tracking("dept_id", "salary"), start_date, end_date
    )
    return states.groupBy("month_end", "dept_id").agg(
        F.count("*").alias("headcount"),
        total("salary", "decimal(20,2)").alias("payroll"),
    )


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's average salary, weighted by duration rather than snapshot count."""
    snapshots = read(spark, data_dir, "staff_snapshots")
    return time_weighted_mean(snapshots, employee_tracking("salary"), "mean_salary")


def restated_timeslice(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2023, 6, 30, 23, 59, 59),
) -> DataFrame:
    """Return employees whose point-in-time state was added or changed by late-arriving rows."""
    snapshots = read(spark, data_dir, "staff_snapshots")
    snapshot_spec = employee_tracking("dept_id", "salary")
    return find_restated_states(
        snapshots, snapshot_spec, as_of, in_first_batch(snapshots, BATCH_COLUMN)
    ).select(
        "emp_id",
        F.col("old.dept_id").alias("old_dept"),
        F.col("old.salary").alias("old_salary"),
        F.col("new.dept_id").alias("new_dept"),
        F.col("new.salary").alias("new_salary"),
        F.when(F.col("old").isNull(), "added").otherwise("changed").alias("verdict"),
    )


def latest_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each claim from the insert-only claim fact table."""
    latest_claims = get_latest_versions(
        read(spark, data_dir, "claim_fact"), "claim_no", "amount"
    )
    return latest_claims.withColumnRenamed("change", "amount_change")
