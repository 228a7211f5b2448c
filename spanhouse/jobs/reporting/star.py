"""Star schema jobs that join fact tables to their dimensions and aggregate the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.functions.comparison import all_not_null
from spanhouse.jobs.staffing import (
    HOURS_TYPE,
    employee_tracking,
    open_warehouse,
    overwrite_table,
    read,
)
from spanhouse.operators.linking import (
    attach_state_as_of,
    link_to_dates,
    link_to_periods,
)
from spanhouse.operators.periods import build_valid_time_periods
from spanhouse.operators.reports import as_was_and_as_is, calendar_rollup
from spanhouse.operators.timeline import VALID_KEY, VALID_ROWS
from spanhouse.operators.totals import totals_per_period
from spanhouse.plans.additions import build_date_dimension
from spanhouse.spec import KEY


def link_fact_to_dates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the claim fact table with its two dates replaced by chronologically ordered date keys.

    The keys reference ``claim_dates`` because the shared date dimension adds dates in any order.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    fact = read(spark, data_dir, "claim_fact")
    date_roles = {"spent_on": "spent_key", "paid_at": "paid_key"}
    warehouse.replace("claim_dates", build_date_dimension(fact, list(date_roles)))
    joined = link_to_dates(fact, warehouse.read("claim_dates"), date_roles)
    warehouse.replace(
        "dated_claim_fact",
        joined.select(KEY, "claim_no", "amount", *date_roles.values()),
    )
    return warehouse.read("dated_claim_fact")


def link_fact_to_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each time entry with the surrogate key of the roster row valid at ``worked_at``."""
    join_keys = ["emp_id", "project_id"]
    entries = read(spark, data_dir, "time_entries").select(
        "entry_id", *join_keys, "worked_at", "hours_worked"
    )
    joined = link_to_periods(
        entries, "worked_at", read(spark, data_dir, "roster_dim"), join_keys
    )
    renamed = joined.withColumnsRenamed(
        {VALID_KEY: "roster_key", VALID_ROWS: "candidates"}
    )
    return overwrite_table(renamed, "rostered_work_fact", warehouse_dir)


def enrich_fact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each time entry with the employee's department and salary as of ``worked_at``."""
    entries = read(spark, data_dir, "time_entries").select(
        "entry_id", "emp_id", "worked_at"
    )
    snapshots = read(spark, data_dir, "staff_snapshots")
    return attach_state_as_of(
        entries, "worked_at", snapshots, employee_tracking("dept_id", "salary")
    )


def fact_totals_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each employee's time entries over the period they spent in each department."""
    snapshots = read(spark, data_dir, "staff_snapshots").filter(all_not_null("emp_id"))
    periods = build_valid_time_periods(snapshots, ["emp_id", "dept_id"], "seen_at")
    entries = read(spark, data_dir, "time_entries")
    totals = totals_per_period(
        periods, entries, ["emp_id"], "worked_at", ["hours_worked"]
    )
    return totals.select(
        *periods.columns,
        F.col("fact_rows").alias("entry_rows"),
        F.col("hours_worked").cast(HOURS_TYPE).alias("total_hours"),
        F.col("fact_days").alias("days_worked"),
    )


def rollup_fact_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up employee counts, hours and billing by year, month and weekday, with subtotals."""
    hours = F.col("hours_worked")
    measures = {"total_hours": hours, "billed": hours * F.col("bill_rate")}
    report = calendar_rollup(
        read(spark, data_dir, "time_entries"), "worked_at", "emp_id", measures
    )
    output_types = {"total_hours": HOURS_TYPE, "billed": "decimal(28,4)"}
    renamed = report.withColumnsRenamed(
        {"fact_rows": "entry_rows", "members": "employees"}
    )
    return renamed.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in output_types.items()}
    )


def report_as_was_and_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly hours by employees' historical (as-was) and current (as-is) department."""
    entries = read(spark, data_dir, "time_entries")
    snapshots = read(spark, data_dir, "staff_snapshots")
    snapshot_spec = employee_tracking("dept_id")
    return as_was_and_as_is(
        entries, "worked_at", "hours_worked", snapshots, snapshot_spec
    ).select(
        F.col("month").alias("work_month"),
        "dept_id",
        F.col("as_was").cast(HOURS_TYPE).alias("hours_as_was"),
        F.col("as_is").cast(HOURS_TYPE).alias("hours_as_is"),
    )
