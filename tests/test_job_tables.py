"""Tests for the warehouse tables that jobs write in addition to their returned results."""

from datetime import datetime

import pytest

from spanhouse import ColumnSpec, LoadRefused, Number, StoreError, load
from spanhouse.jobs.listing import discover_jobs
from spanhouse.jobs.loading.dates import load_date_dimension_first
from spanhouse.jobs.quality.repairs import (
    compact_superseded_periods,
    regrain_stored_dimension,
    relink_fact_after_compaction,
    repair_date_dimension,
    repair_fact_copies,
)
from spanhouse.jobs.quality.upkeep import (
    WIDE_CLAIM_FACT,
    migrate_fact_layout,
    purge_departed_employees,
)
from spanhouse.jobs.reporting.star import link_fact_to_dates
from spanhouse.jobs.staffing import read
from spanhouse.jobs.statements import read_job_statement
from spanhouse.plans.migration import Backfill, migrate_fact
from spanhouse.spec import DATE_DIMENSION, KEY
from tests.helpers import bag, read_files_recursively, run_duckdb_query, table, values


@pytest.mark.parametrize(
    "name",
    [
        "load_date_dimension_merge",
        "migrate_fact_layout",
        "purge_departed_employees",
    ],
)
def test_job_rerun_writes_nothing(spark, awkward_dir, tmp_path, name):
    job = discover_jobs()[name]
    input_files = read_files_recursively(awkward_dir)
    job(spark, str(awkward_dir), str(tmp_path))
    output_files = read_files_recursively(tmp_path)
    job(spark, str(awkward_dir), str(tmp_path))
    assert output_files and read_files_recursively(tmp_path) == output_files
    assert read_files_recursively(awkward_dir) == input_files


@pytest.mark.parametrize(
    ("repair", "name"),
    [(repair_fact_copies, "claim_fact"), (repair_date_dimension, DATE_DIMENSION)],
)
def test_repair_is_idempotent(spark, awkward_dir, warehouse, repair, name):
    report_df = repair(spark, str(awkward_dir), warehouse.root.path)
    rerun_report_df = repair(spark, str(awkward_dir), warehouse.root.path)
    assert bag(warehouse.read(name)) == bag(report_df.drop("copies"))
    assert set(values(rerun_report_df, "copies")) == {1}


def test_compaction_writes_exactly_the_retained_rows(spark, awkward_dir, warehouse):
    key_map_df = compact_superseded_periods(
        spark, str(awkward_dir), warehouse.root.path
    )
    retained_keys = set(values(key_map_df, "kept_key"))
    original_rows = read(spark, str(awkward_dir), "roster_dim").collect()
    expected = [row for row in original_rows if row[KEY] in retained_keys]
    assert bag(warehouse.read("compact_roster_dim")) == bag(expected)


def test_grain_change_maps_old_surrogate_keys_to_new_keys(
    spark, awkward_dir, warehouse
):
    teams_df = regrain_stored_dimension(spark, str(awkward_dir), warehouse.root.path)
    new_keys = {(row.emp_id, row.project_id): row[KEY] for row in teams_df.collect()}
    original_rows = read(spark, str(awkward_dir), "roster_dim").collect()
    expected = [
        (row[KEY], new_keys[row.emp_id, row.project_id]) for row in original_rows
    ]
    assert bag(warehouse.read("team_key_map")) == bag(expected)


def test_date_keys_are_chronological_in_populated_warehouse(
    spark, sample_dir, tmp_path
):
    load_date_dimension_first(spark, str(sample_dir), str(tmp_path))
    _, expected = run_duckdb_query(sample_dir, read_job_statement(link_fact_to_dates))
    assert bag(link_fact_to_dates(spark, str(sample_dir), str(tmp_path))) == bag(
        expected
    )


def test_relinking_is_idempotent_and_creates_no_orphans(spark, awkward_dir, tmp_path):
    first_counts, rerun_counts = (
        bag(
            relink_fact_after_compaction(spark, str(awkward_dir), str(tmp_path)).select(
                "outcome"
            )
        )
        for _ in range(2)
    )
    assert first_counts["moved",] > 0 == rerun_counts["moved",]
    assert rerun_counts["kept",] == first_counts["kept",] + first_counts["moved",]


def test_fact_migration_updates_date_dimension_and_allows_reloads(
    spark, awkward_dir, warehouse
):
    fact_df = migrate_fact_layout(spark, str(awkward_dir), warehouse.root.path)
    days = {
        f"{filed_at:%d/%m/%Y}" for filed_at in values(fact_df, "filed_at") if filed_at
    }
    assert days <= set(values(warehouse.read(DATE_DIMENSION), "full_date_arabic"))
    result = load(
        read(spark, str(awkward_dir), "expense_claims"), warehouse, WIDE_CLAIM_FACT
    )
    assert result.outcome == "merged" and result.rows_added > 0


def test_rejected_migration_leaves_fact_unchanged(spark, warehouse):
    warehouse.append("f", table(spark, "srg_key bigint, id int", [(1, 7), (2, 100)]))
    files_before = read_files_recursively(warehouse.root.path)
    duplicate_key_backfill = Backfill(
        table(spark, "id int, v int", [(7, 1), (7, 2)]), "id", "id", ("v",)
    )
    for kwargs in (
        {"changes": (ColumnSpec("id", type=Number(2)),)},
        {"backfill": duplicate_key_backfill},
    ):
        with pytest.raises(LoadRefused):
            migrate_fact(warehouse, "f", **kwargs)
    assert read_files_recursively(warehouse.root.path) == files_before


def test_purge_respects_cutoff_and_removes_old_files(spark, awkward_dir, warehouse):
    warehouse_dir = warehouse.root.path
    remaining_df = purge_departed_employees(
        spark, str(awkward_dir), warehouse_dir, datetime(2100, 1, 1)
    )
    assert set(values(remaining_df, "emp_id")) == {None}
    assert set(
        values(spark.read.parquet(f"{warehouse_dir}/roster_dim.parquet"), "emp_id")
    ) == {None}
    with pytest.raises(StoreError, match="stay readable"):
        purge_departed_employees(spark, str(awkward_dir), warehouse_dir)
