"""Temporal queries on the existing roster dimension, which has overlapping validity periods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.functions.comparison import all_not_null
from spanhouse.jobs.staffing import ROSTER_NATURAL_KEY, read, nullify_empty_strings
from spanhouse.operators.overlap import overlap_join
from spanhouse.operators.periods import (
    compare_instants,
    count_members_by_day,
    count_overlaps,
    clip_to_window,
    merge_periods,
    timeslice,
    find_coverage_gaps,
    build_valid_time_periods,
)
from spanhouse.spec import END, KEY, START


def dimension_timeslice(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2023, 6, 15, 9)
) -> DataFrame:
    """Return the distinct (employee, project, duty) assignments valid at a point in time."""
    return timeslice(read(spark, data_dir, "roster_dim"), ROSTER_NATURAL_KEY, as_of)


def roster_turnover(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = datetime(2023, 6, 15, 9),
    later: datetime = datetime(2023, 12, 15, 9),
) -> DataFrame:
    """Compare the roster at two timestamps to find who joined, left or stayed on each project."""
    roster = read(spark, data_dir, "roster_dim")
    return compare_instants(roster, ["emp_id", "project_id"], earlier, later)


def periods_in_window(
    spark: SparkSession,
    data_dir: str,
    window_start: datetime = datetime(2023, 4, 3, 9),
    window_end: datetime = datetime(2023, 9, 29, 9),
) -> DataFrame:
    """Clip roster periods to a reporting window and classify how each one overlaps it."""
    clipped = clip_to_window(
        read(spark, data_dir, "roster_dim"), window_start, window_end
    )
    return clipped.drop("duty", START, END)


def coalesce_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each employee's roster periods into continuous periods and report the gaps between."""
    roster = read(spark, data_dir, "roster_dim").filter(all_not_null("emp_id"))
    return merge_periods(
        roster.withColumn("merged_rows", F.lit(1)), ["emp_id"], "merged_rows"
    )


def period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in roster coverage during each project's lifetime."""
    project_periods = build_valid_time_periods(
        read(spark, data_dir, "project_snapshots"), ["project_id"], "seen_at"
    )
    return find_coverage_gaps(
        project_periods, read(spark, data_dir, "roster_dim"), ["project_id"]
    )


def period_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each roster row, count the employee's overlapping rows on the same and other projects."""
    roster = read(spark, data_dir, "roster_dim").filter(all_not_null("emp_id"))
    keys_by_scope = {
        "any_project": ["emp_id"],
        "same_project": ["emp_id", "project_id"],
    }
    other_project_count = (F.col("any_project") - F.col("same_project")).alias(
        "other_project"
    )
    return count_overlaps(roster, keys_by_scope).select(
        KEY, "emp_id", "same_project", other_project_count
    )


def join_dimensions_on_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join roster rows to overlapping project phases and return the intersection of each pair."""
    snapshots = nullify_empty_strings(
        read(spark, data_dir, "project_snapshots"), "phase"
    )
    phases = build_valid_time_periods(snapshots, ["project_id", "phase"], "seen_at")
    roster = read(spark, data_dir, "roster_dim").drop("duty")
    joined = overlap_join(roster, phases, ["project_id"])
    return joined.select(KEY, "phase", "emp_id", "project_id", START, END)


def headcount_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily headcount per project, collapsed into date ranges with a constant count."""
    roster = read(spark, data_dir, "roster_dim")
    return count_members_by_day(roster, ["project_id"], "emp_id", "headcount")
