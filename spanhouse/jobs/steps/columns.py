"""Select, rename, cast and profile columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanhouse.jobs.staffing import read
from spanhouse.operators.mapping import (
    cast_number,
    cast_text,
    rename_columns,
    resize_columns,
    select_columns,
)
from spanhouse.operators.profiling import profile_columns
from spanhouse.spec import Number, Text


def pick_booking_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select employee, work time and hours, preserving source column order and duplicate rows."""
    entries = read(spark, data_dir, "time_entries")
    return select_columns(entries, ["WORKED_AT", "EMP_ID", "HOURS_WORKED"])


def rename_reporting_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename staff snapshot columns from the manager's perspective, reusing the name ``emp_id``."""
    snapshots = read(spark, data_dir, "staff_snapshots")
    return rename_columns(snapshots, {"emp_id": "report_id", "manager_id": "emp_id"})


def grades_as_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast pay grades from strings to whole numbers. Invalid values fail the job."""
    grades = read(spark, data_dir, "staff_snapshots").select("emp_id", "grade_text")
    return cast_number(grades, "grade_text", 22).withColumnRenamed(
        "grade_text", "grade"
    )


def claims_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each claim's amount and filing date to strings."""
    claims = read(spark, data_dir, "expense_claims").select(
        "claim_id", "amount", "filed_at"
    )
    return cast_text(claims, "amount", "filed_at")


def resize_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit project titles to 120 bytes, and round budgets to whole numbers."""
    projects = read(spark, data_dir, "project_snapshots")
    return resize_columns(projects, {"title": Text(120), "budget": Number(13)})


def profile_claim_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the existing claim fact table, which has no catalog-declared sizes."""
    return profile_columns(read(spark, data_dir, "claim_fact")).drop("declared_size")
