"""Search, sort and paginate source and warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.jobs.staffing import read
from spanhouse.operators.browse import (
    ROW_NO,
    browse,
    descending,
    page_count,
    page_rows,
    run_searches,
    search_rows,
    sort_rows,
)
from spanhouse.spec import KEY

CLAIM_SEARCHES = (
    '"audit trail" paid',
    '"CAFÉ lease" "second pass"',
    '"plan on site"',
    'meals "5 06:00"',
)


def browse_source_table(
    spark: SparkSession, data_dir: str, search: str = "Paid rail", page: int = 2
) -> DataFrame:
    """Return one page of the claims matching a search, sorted by amount descending."""
    claims = read(spark, data_dir, "expense_claims")
    page_df = browse(claims, search, [descending("amount"), "claim_id"], page)
    columns = "claim_id", "category", "amount", "claim_state", "memo"
    return page_df.select(ROW_NO, *columns, "matched_rows", "total_rows")


def browse_warehouse_page(
    spark: SparkSession, data_dir: str, page: int | None = None
) -> DataFrame:
    """Return a page of claim facts sorted by employee and recency, by default the middle page."""
    fact = read(spark, data_dir, "claim_fact")
    num_pages = page_count(fact.count())
    page = page or max((num_pages + 1) // 2, 1)
    page_df = page_rows(fact, ["employee_id", descending("spent_on"), KEY], page)
    pagination = {"page_no": page, "page_count": num_pages}
    return page_df.withColumns(
        {name: F.lit(n).cast("long") for name, n in pagination.items()}
    )


def search_time_entries(
    spark: SparkSession, data_dir: str, search: str = "CAFÉ 2024-0"
) -> DataFrame:
    """Return the time entries in which every search term appears in at least one column."""
    return search_rows(read(spark, data_dir, "time_entries"), search)


def search_phrases(
    spark: SparkSession,
    data_dir: str,
    table: str = "expense_claims",
    searches: Sequence[str] = CLAIM_SEARCHES,
    output_columns: Sequence[str] = ("claim_id", "category", "claim_state", "memo"),
) -> DataFrame:
    """Run several searches over all columns of a table; quoted terms must match as a phrase."""
    return run_searches(read(spark, data_dir, table), searches).select(
        "search_no", *output_columns
    )


def sort_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all time entries, ordered by activity and then by hours descending."""
    columns = "activity", "hours_worked", "worked_at", "entry_id"
    entries = read(spark, data_dir, "time_entries").select(*columns)
    return sort_rows(
        entries, ["activity", descending("hours_worked"), "worked_at", "entry_id"]
    )
