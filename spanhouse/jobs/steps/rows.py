"""Group, match, number and paginate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanhouse.jobs.staffing import CLAIM_FACT, read, compute_roster_periods
from spanhouse.layout import time_columns
from spanhouse.operators.browse import descending, page_rows
from spanhouse.operators.dates import distinct_days, find_new_days
from spanhouse.operators.keys import add_surrogate_keys
from spanhouse.operators.mapping import map_columns
from spanhouse.operators.matching import find_new_periods, find_new_rows
from spanhouse.operators.periods import build_valid_time_periods


def booking_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period during which each employee logged work on each project."""
    return build_valid_time_periods(
        read(spark, data_dir, "time_entries"), ["emp_id", "project_id"], "worked_at"
    )


def claim_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct expense, filing and payment dates across all claims."""
    claims = read(spark, data_dir, "expense_claims")
    return distinct_days(claims, time_columns(claims.schema))


def unstored_claim_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim dates missing from the existing date dimension."""
    return find_new_days(
        claim_days(spark, data_dir), read(spark, data_dir, "stored_dates")
    )


def unstored_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a reload would insert into the claim fact table."""
    incoming_df = map_columns(
        read(spark, data_dir, "expense_claims"), CLAIM_FACT.columns
    )
    return find_new_rows(incoming_df, read(spark, data_dir, "claim_fact"))


def unstored_roster_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods that a reload would insert into the roster dimension."""
    return find_new_periods(
        compute_roster_periods(spark, data_dir), read(spark, data_dir, "roster_dim")
    )


def keyed_roster_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to every roster check, ordering by all columns."""
    checks = read(spark, data_dir, "roster_checks")
    return add_surrogate_keys(checks, checks.columns)


def highest_rates_page(spark: SparkSession, data_dir: str, page: int = 3) -> DataFrame:
    """Return one page of time entries, sorted by billing rate descending."""
    return page_rows(
        read(spark, data_dir, "time_entries"), [descending("bill_rate")], page
    )
