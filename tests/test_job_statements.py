"""Tests that every job with a reference SQL statement returns exactly the same result."""

import pytest

from spanhouse.jobs.listing import discover_jobs
from spanhouse.jobs.statements import read_job_statement
from tests.helpers import assert_matches_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if read_job_statement(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(spark, JOBS[name], sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_hot_keys(
    spark, awkward_dir, tiny_slices, name
):
    assert_matches_sql(spark, JOBS[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "browse_warehouse_page",
        "estimate_text_size_quantiles",
        "export_dimension_csv_file",
        "export_fact_csv",
        "fill_calendar_gaps",
        "lineage_periods",
        "rollup_fact_by_hierarchy",
        "upsert_change_history",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, JOBS[name], empty_dir)
