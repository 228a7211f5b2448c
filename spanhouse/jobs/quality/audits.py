"""Read-only jobs that audit the sources and reconcile warehouse tables against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.functions.clock import month_start
from spanhouse.jobs.staffing import (
    BATCH_COLUMN,
    CLAIM_FACT,
    HOURS_TYPE,
    ROSTER_NATURAL_KEY,
    union_table_reports,
    employee_tracking,
    read,
    compute_roster_periods,
    read_roster_observations,
)
from spanhouse.operators.audits import (
    interrupted_periods,
    late_rows,
    count_orphan_facts,
    snapshot_conflicts,
    sum_superseded_by_month,
)
from spanhouse.operators.integrity import check_dates, check_dimension, check_fact
from spanhouse.operators.mapping import map_columns, resize_columns
from spanhouse.operators.matching import find_new_periods
from spanhouse.operators.periods import build_valid_time_periods
from spanhouse.operators.reconcile import (
    preview_reload,
    reconcile,
    preview_strict_dimension_merge,
    preview_strict_fact_merge,
)
from spanhouse.spec import Number


def new_fact_rows_strict_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims a merge on null-unsafe ``=`` would insert, and whether each is truly new."""
    claims_df = read(spark, data_dir, "expense_claims")
    fact_df = read(spark, data_dir, "claim_fact")
    inserts_df = preview_strict_fact_merge(claims_df, fact_df, CLAIM_FACT.columns)
    return inserts_df.select(F.col("claim_no").alias("claim_id"), "reason")


def new_periods_strict_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster periods a merge on null-unsafe ``=`` would insert, even if already stored."""
    dimension_df = read(spark, data_dir, "roster_dim")
    return preview_strict_dimension_merge(
        compute_roster_periods(spark, data_dir), dimension_df
    )


def new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster members not yet in the dimension, with their periods."""
    dimension_df = read(spark, data_dir, "roster_dim")
    return find_new_periods(
        compute_roster_periods(spark, data_dir), dimension_df, match_period=False
    )


def preview_dimension_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a reload, showing how each roster member's period has changed since the last load."""
    dimension_df = read(spark, data_dir, "roster_dim")
    return preview_reload(
        read_roster_observations(spark, data_dir),
        dimension_df,
        ROSTER_NATURAL_KEY,
        "seen_at",
    )


def reconcile_fact_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the claim fact table with the source claims by month."""
    source_df = map_columns(read(spark, data_dir, "expense_claims"), CLAIM_FACT.columns)
    month = month_start(F.col("spent_on")).alias("spent_month")
    report_df = reconcile(
        source_df, read(spark, data_dir, "claim_fact"), month, "amount"
    )
    return resize_columns(
        report_df, dict.fromkeys(["source_amount", "fact_amount"], Number(22, 2))
    )


def find_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count time entries whose employee or project is unknown or outside its valid-time period."""
    snapshot_tables = {"emp_id": "staff_snapshots", "project_id": "project_snapshots"}
    periods_by_key = {
        key_column: build_valid_time_periods(
            read(spark, data_dir, table), [key_column], "seen_at"
        )
        for key_column, table in snapshot_tables.items()
    }
    orphan_counts_df = count_orphan_facts(
        read(spark, data_dir, "time_entries"), "worked_at", periods_by_key
    )
    return orphan_counts_df.withColumnRenamed("fact_rows", "entry_rows")


def find_snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots with conflicting attributes for the same employee and timestamp."""
    tracked_columns = (
        "full_name",
        "dept_id",
        "job_title",
        "grade_text",
        "salary",
        "manager_id",
    )
    return snapshot_conflicts(
        read(spark, data_dir, "staff_snapshots"), employee_tracking(*tracked_columns)
    )


def find_interrupted_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find department periods that overstate tenure because the employee left and returned."""
    snapshots_df = read(spark, data_dir, "staff_snapshots")
    return interrupted_periods(snapshots_df, employee_tracking("dept_id"))


def late_rows_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving time entries per batch that a load of only recent rows would miss."""
    return late_rows(read(spark, data_dir, "time_entries"), BATCH_COLUMN, "worked_at")


def measure_corrected_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the monthly hours that an insert-only fact table overcounts for corrected bookings."""
    value_columns = "approved_at", "hours_worked", "worked_at"
    entries_df = read(spark, data_dir, "time_entries")
    versions_df = entries_df.groupBy("entry_id", *value_columns).agg(
        F.min(BATCH_COLUMN).alias(BATCH_COLUMN)
    )
    monthly_df = sum_superseded_by_month(
        versions_df,
        "entry_id",
        [BATCH_COLUMN, *value_columns],
        "worked_at",
        "hours_worked",
    )
    sum_columns = "counted", "current", "surplus"
    return monthly_df.select(
        F.col("month").alias("work_month"),
        "versions",
        "superseded_versions",
        F.col("corrected").alias("corrected_bookings"),
        *(F.col(name).cast(HOURS_TYPE).alias(f"{name}_hours") for name in sum_columns),
    )


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations in each warehouse table to identify the repairs needed."""
    dates_df = read(spark, data_dir, "stored_dates")
    reports_by_table = {
        "claim_fact": check_fact(read(spark, data_dir, "claim_fact"), dates_df),
        "roster_dim": check_dimension(read(spark, data_dir, "roster_dim")),
        "stored_dates": check_dates(dates_df),
    }
    return union_table_reports(reports_by_table)
