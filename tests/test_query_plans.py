"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from spanhouse import LoadSpec, ParquetStore
from spanhouse.jobs.listing import discover_jobs
from spanhouse.plans.additions import PositionedLoadSource
from spanhouse.sources.csv import export_csv_file, read_records

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return plan.count(") Exchange\n")


def assert_no_shuffle_before_offset_join(plan):
    """Assert that scanned rows reach the broadcast offset join with no shuffle or materialization."""
    streamed_side = plan[: plan.index("BroadcastExchange")]
    assert (
        "Scan" in streamed_side
        and "Exchange" not in streamed_side
        and "ExistingRDD" not in streamed_side
    )


def capture_executed_plans(spark, action):
    """Run an action and return the physical plan of every query it executes, not just the last."""

    def get_plans_by_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        execution_list = (
            spark._jsparkSession.sharedState().statusStore().executionsList()
        )
        executions = (
            execution_list.apply(index) for index in range(execution_list.size())
        )
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    last_id = max(get_plans_by_execution_id(), default=-1)
    action()
    plans = {
        exec_id: plan
        for exec_id, plan in get_plans_by_execution_id().items()
        if exec_id > last_id
    }
    assert last_id + 1 in plans
    return list(plans.values())


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("search_time_entries", 0),
        ("periods_in_window", 0),
        ("booking_periods", 1),
        ("dimension_timeslice", 1),
        ("preview_dimension_reload", 1),
        ("new_fact_rows_strict_nulls", 1),
        ("restated_timeslice", 1),
        ("coalesce_periods", 2),
        ("enrich_fact_as_of", 2),
        ("find_interrupted_periods", 2),
        ("time_weighted_average", 2),
        ("period_overlap_counts", 2),
    ],
)
def test_jobs_run_in_jvm_within_shuffle_limit(
    spark, sample_dir, plan_of, name, most_shuffles
):
    plan = plan_of(JOBS[name](spark, str(sample_dir)))
    assert count_shuffles(plan) <= most_shuffles
    for forbidden in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["periods_in_window"](spark, str(sample_dir)))
    assert (
        "LessThanOrEqual(start_date" in plan and "GreaterThanOrEqual(end_date" in plan
    )
    assert "duty" not in plan


def test_initial_fact_load_avoids_shuffle_and_prunes_columns(
    spark, sample_dir, plan_of
):
    spec = LoadSpec.fact("f", "emp_id", "worked_at")
    source_store = ParquetStore(spark, str(sample_dir))
    positioned_rows = source_store.located("time_entries", ["emp_id", "worked_at"])
    plan = plan_of(PositionedLoadSource(positioned_rows, spec).additions(None).rows)
    assert_no_shuffle_before_offset_join(plan)
    assert "note" not in plan


def test_csv_lines_are_numbered_without_shuffle(spark, tmp_path, plan_of):
    export_csv_file(spark.range(50), str(tmp_path / "numbers.csv"))
    assert_no_shuffle_before_offset_join(
        plan_of(read_records(spark, str(tmp_path / "numbers.csv")))
    )


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("enrich_fact_as_of", "time_entries"),
        ("link_fact_to_dimension", "time_entries"),
        ("build_change_history", "staff_snapshots"),
    ],
)
def test_hot_keys_are_sampled_without_count_query(
    spark, sample_dir, tiny_slices, name, source
):
    plans = capture_executed_plans(
        spark, lambda: JOBS[name](spark, str(sample_dir)).collect()
    )
    sample_plan, *other_plans = (plan for plan in plans if f"{source}.parquet" in plan)
    assert ") Sample" in sample_plan and len(other_plans) == 1


def test_late_rows_job_shuffles_full_rows_once(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["late_rows_by_batch"](spark, str(sample_dir)))
    assert len(re.findall(r"hashpartitioning\(.*note", plan)) == 1


@pytest.mark.parametrize("name", ["coalesce_periods", "find_interrupted_periods"])
def test_hot_key_plan_scans_source_once(spark, awkward_dir, tiny_slices, plan_of, name):
    plan = plan_of(JOBS[name](spark, str(awkward_dir)))
    assert "_slice" in plan and plan.count(") Scan parquet") == 1
    # Every input needs two shuffles; a third merges the slices of the hot keys.
    assert count_shuffles(plan) == 3
