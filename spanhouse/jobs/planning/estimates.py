"""Low-cost statistics for sizing the largest sources before loading them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.jobs.staffing import BATCH_COLUMN, open_warehouse, read
from spanhouse.operators.batches import batch_numbers
from spanhouse.operators.estimates import (
    estimate_members,
    find_heavy_hitters,
    estimate_member_growth,
    summarize_batches,
    text_size_quantiles,
)

CANDIDATE_DIMENSIONS = (
    ("emp_id",),
    ("project_id",),
    ("emp_id", "project_id"),
    ("emp_id", "project_id", "activity"),
    ("emp_id", "project_id", "activity", "note"),
)

FREE_TEXT_COLUMNS = {
    "time_entries": "note",
    "expense_claims": "memo",
    "staff_snapshots": "full_name",
}
SIZE_QUANTILES = (500, 900, 990, 999)

MEMBER_SKETCHES_TABLE = "member_summaries"


def estimate_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate dimension over the time entries."""
    return estimate_members(read(spark, data_dir, "time_entries"), CANDIDATE_DIMENSIONS)


def estimate_text_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90, p99 and p99.9 value sizes of the free-text columns."""
    quantile_dfs = (
        text_size_quantiles(read(spark, data_dir, table), column, SIZE_QUANTILES)
        for table, column in FREE_TEXT_COLUMNS.items()
    )
    return reduce(DataFrame.union, quantile_dfs)


def estimate_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot employee and project keys, such as pooled accounts, reaching 1% of time entries."""
    return find_heavy_hitters(
        read(spark, data_dir, "time_entries"), ["emp_id", "project_id"]
    )


def estimate_dimension_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the growth in distinct employee-project pairs with each batch.

    One sketch is stored per batch, and batches that already have a sketch are skipped.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    entries_df = read(spark, data_dir, "time_entries")
    sketches_df = warehouse.find(MEMBER_SKETCHES_TABLE)
    if sketches_df is not None:
        entries_df = entries_df.filter(
            ~F.col(BATCH_COLUMN).isin(batch_numbers(sketches_df, BATCH_COLUMN))
        )
    warehouse.append(
        MEMBER_SKETCHES_TABLE,
        summarize_batches(entries_df, BATCH_COLUMN, ["emp_id", "project_id"]),
    )
    return estimate_member_growth(warehouse.read(MEMBER_SKETCHES_TABLE), BATCH_COLUMN)
