"""Build the full tables that a load would produce, assigning surrogate keys in sorted row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanhouse.jobs.staffing import CLAIM_FACT, ROSTER_DIMENSION, open_warehouse, read
from spanhouse.layout import time_columns
from spanhouse.plans.additions import (
    build_date_dimension,
    build_dimension,
    build_fact,
    merge_date_dimension,
    merge_dimension,
    merge_fact,
)
from spanhouse.plans.loader import load_table
from spanhouse.sources.parquet import ParquetStore
from spanhouse.spec import LoadSpec


def fresh_claim_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim fact table that an initial load of the current source would produce."""
    return build_fact(read(spark, data_dir, "expense_claims"), CLAIM_FACT.columns)


def reloaded_claim_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing claim fact table as it would be after a reload."""
    claims = read(spark, data_dir, "expense_claims")
    fact = read(spark, data_dir, "claim_fact")
    return merge_fact(claims, fact, CLAIM_FACT.columns)


def fresh_roster_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster dimension that an initial load of the current source would produce."""
    return build_dimension(
        read(spark, data_dir, "roster_checks"), ROSTER_DIMENSION.columns
    )


def reloaded_roster_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing roster dimension as it would be after a reload."""
    checks = read(spark, data_dir, "roster_checks")
    roster = read(spark, data_dir, "roster_dim")
    return merge_dimension(checks, roster, ROSTER_DIMENSION.columns)


def fresh_claim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension from the expense claims only."""
    claims = read(spark, data_dir, "expense_claims")
    return build_date_dimension(claims, time_columns(claims.schema))


def reloaded_work_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing date dimension with the time entry dates merged in."""
    entries = read(spark, data_dir, "time_entries")
    dates = read(spark, data_dir, "stored_dates")
    return merge_date_dimension(entries, dates, time_columns(entries.schema))


def load_teams_from_two_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create a team dimension from the roster checks, then merge the time entries into it."""
    sources = ParquetStore(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    for table, time_column in (
        ("roster_checks", "seen_at"),
        ("time_entries", "worked_at"),
    ):
        spec = LoadSpec.dimension(
            "crew_dim", "emp_id", "project_id", time_column, sorted_keys=True
        )
        load_table(sources, table, warehouse, spec)
    return warehouse.read("crew_dim")
