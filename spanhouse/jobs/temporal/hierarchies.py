"""Jobs for reporting lines, the department hierarchy and project lineage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.functions.aggregates import total
from spanhouse.functions.comparison import all_not_null
from spanhouse.jobs.staffing import HOURS_TYPE, employee_tracking, overwrite_table, read
from spanhouse.operators.hierarchy import (
    ancestor_periods,
    find_roots,
    connected_components,
    subtree_totals,
)
from spanhouse.operators.history import SnapshotSpec, get_latest_states
from spanhouse.operators.periods import bounding_periods, build_valid_time_periods
from spanhouse.operators.skew import salted_join
from spanhouse.spec import END, START


def reporting_chains_at_instant(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 6, 30, 23, 59, 59),
) -> DataFrame:
    """Traverse each employee's reporting chain to its root at a point in time, and flag cycles."""
    staff = get_latest_states(
        read(spark, data_dir, "staff_snapshots"), employee_tracking("manager_id"), as_of
    )
    chains = find_roots(staff, "emp_id", "manager_id")
    return chains.replace("unknown_parent", "unknown_manager", "ending")


def hierarchy_periods(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a bridge table of direct and indirect reporting lines with their validity periods."""
    snapshots = read(spark, data_dir, "staff_snapshots")
    edges = build_valid_time_periods(snapshots, ["emp_id", "manager_id"], "seen_at")
    return overwrite_table(
        ancestor_periods(edges, "emp_id", "manager_id"), "staff_bridge", warehouse_dir
    )


def rollup_fact_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum project hours per department, both including and excluding its descendants."""
    project_departments = get_latest_states(
        read(spark, data_dir, "project_snapshots"),
        SnapshotSpec("project_id", "seen_at", ("dept_id",)),
    )
    departments = get_latest_states(
        read(spark, data_dir, "dept_snapshots"),
        SnapshotSpec("dept_id", "seen_at", ("parent_id",)),
    )
    hours = (
        read(spark, data_dir, "time_entries")
        .groupBy("project_id")
        .agg(F.sum("hours_worked").alias("own_hours"))
        .join(project_departments, "project_id")
        .groupBy("dept_id")
        .agg(total("own_hours", HOURS_TYPE).alias("own_hours"))
    )
    departments_with_hours = departments.join(hours, "dept_id", "left").fillna(
        0, ["own_hours"]
    )
    return subtree_totals(
        departments_with_hours, "dept_id", "parent_id", "own_hours"
    ).select(
        "dept_id",
        "own_hours",
        F.col("tree_size").alias("tree_depts"),
        F.col("tree_total").cast(HOURS_TYPE).alias("tree_hours"),
    )


def lineage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared durable ID and overall period to projects in the same lineage."""
    snapshots = read(spark, data_dir, "project_snapshots").filter(
        all_not_null("project_id")
    )
    projects = connected_components(
        build_valid_time_periods(snapshots, ["project_id"], "seen_at"),
        snapshots.select("project_id", "replaces_id"),
    )
    family_periods = bounding_periods(
        projects, ["family_id"], F.count("*").alias("family_size")
    )
    joined = salted_join(projects.drop(START, END), family_periods, ["family_id"])
    return joined.select("project_id", "family_id", "family_size", START, END)
