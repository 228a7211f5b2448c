"""Tests comparing estimates with exact counts and forecasts with holdout data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spanhouse.jobs.planning.estimates import (
    estimate_dimension_growth,
    estimate_dimension_sizes,
    estimate_heavy_keys,
)
from spanhouse.jobs.planning.forecasts import (
    forecast_daily_fact_rows,
    predict_open_periods,
)
from spanhouse.jobs.staffing import BATCH_COLUMN, employee_tracking, read
from spanhouse.operators.estimates import find_heavy_hitters
from spanhouse.operators.forecasting import forecast_daily_rows, score_open_periods
from tests.helpers import at, bag, setting, run_duckdb_query, table, values


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def count_rows(data_dir, query):
    return run_duckdb_query(data_dir, f"SELECT count(*) FROM ({query})")[1][0][0]


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def compute_roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()
    n_pos = sum(labels)
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_dimension_size_estimates_are_within_tolerance(spark, folder):
    estimates = estimate_dimension_sizes(spark, str(folder)).collect()
    assert len(estimates) == 5
    for attributes, source_rows, estimated_rows in estimates:
        columns = ", ".join(
            f"nullif({name}::VARCHAR, '')" for name in attributes.split(",")
        )
        distinct_count = count_rows(
            folder, f"SELECT DISTINCT {columns} FROM time_entries"
        )
        assert estimated_rows == approx_count(distinct_count)
        assert source_rows == count_rows(folder, "FROM time_entries")


def test_growth_estimates_are_accurate_and_reuse_sketches(
    spark, folder, empty_dir, tmp_path
):
    growth = estimate_dimension_growth(spark, str(folder), str(tmp_path)).collect()
    assert len(growth) == 4
    members_query = (
        "SELECT DISTINCT emp_id, project_id FROM time_entries WHERE batch_no"
    )
    for batch_no, batch_rows, batch_members, total_members in growth:
        assert batch_rows == count_rows(
            folder, f"FROM time_entries WHERE batch_no = {batch_no}"
        )
        assert batch_members == approx_count(
            count_rows(folder, f"{members_query} = {batch_no}")
        )
        assert total_members == approx_count(
            count_rows(folder, f"{members_query} <= {batch_no}")
        )
    for source_dir in (folder, empty_dir):
        rerun_df = estimate_dimension_growth(spark, str(source_dir), str(tmp_path))
        assert bag(rerun_df) == bag(growth)


def test_heavy_key_estimates_include_frequent_and_exclude_rare_keys(spark, folder):
    total_rows = count_rows(folder, "FROM time_entries")
    estimates = {
        row[:2]: row for row in estimate_heavy_keys(spark, str(folder)).collect()
    }
    keys_query = (
        "UNPIVOT (SELECT emp_id, project_id FROM time_entries) ON emp_id, project_id"
    )
    counts = Counter(run_duckdb_query(folder, keys_query)[1])
    assert {key for key, count in counts.items() if count >= total_rows / 100} <= set(
        estimates
    )
    for key, row in estimates.items():
        assert counts[key] >= total_rows / 200
        assert row.estimated_rows == pytest.approx(counts[key], abs=total_rows / 200)
        assert row.source_rows == total_rows


def test_estimates_handle_empty_source(spark, empty_dir):
    sizes_df = estimate_dimension_sizes(spark, str(empty_dir))
    assert bag(sizes_df.drop("attributes")) == bag([(0, 0)] * 5)
    assert estimate_heavy_keys(spark, str(empty_dir)).isEmpty()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    key = F.when(bucket < 10, -1).when(bucket < 14, -2).when(bucket >= 100, F.col("id"))
    df = spark.range(300_000).select(
        key.alias("k"), F.lit(None).cast("long").alias("unused")
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        (result,) = find_heavy_hitters(df, ["k", "unused"]).collect()
    assert (result.key_value, result.estimated_rows) == (
        -1,
        pytest.approx(3000, abs=750),
    )


@pytest.mark.parametrize("tables", ["larger_dir", "largest_dir"])
def test_open_period_scores_outperform_end_date_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_df = predict_open_periods(spark, str(data_dir))
    _, expected_periods = run_duckdb_query(
        data_dir,
        """
        SELECT emp_id, dept_id, max(seen_at) FILTER (batch_no < last_batch) AS known_end,
               coalesce(max(seen_at) > known_end, false)
        FROM (SELECT *, max(batch_no) OVER () AS last_batch FROM staff_snapshots)
        WHERE emp_id IS NOT NULL
        GROUP BY 1, 2
        HAVING known_end IS NOT NULL
        """,
    )
    assert bag(scored_df.drop("score")) == bag(expected_periods)
    _, _, end_dates, labels, scores = map(list, zip(*scored_df.collect()))
    assert all(0 < score < 1 for score in scores)
    assert sum(scores) == pytest.approx(sum(labels), rel=0.1)
    assert compute_roc_auc(scores, labels) > compute_roc_auc(end_dates, labels)


def test_holdout_batch_does_not_leak_into_scores(spark, folder):
    snapshots_df = read(spark, str(folder), "staff_snapshots")
    is_holdout = F.col(BATCH_COLUMN) == snapshots_df.agg(F.max(BATCH_COLUMN)).first()[0]
    masked_df = snapshots_df.withColumn(
        "seen_at", F.when(~is_holdout, F.col("seen_at"))
    ).repartition(3)
    baseline_df, rescored_df = (
        score_open_periods(df, employee_tracking("dept_id"), BATCH_COLUMN).orderBy(
            "emp_id", "dept_id"
        )
        for df in (snapshots_df, masked_df)
    )
    assert values(rescored_df, "score") == pytest.approx(
        values(baseline_df, "score"), abs=1e-9
    )
    assert not any(values(rescored_df, "grew"))


def test_later_end_dates_score_higher_without_training_data(spark):
    schema = "emp_id int, dept_id int, seen_at timestamp_ntz, batch_no int"
    rows = [
        (1, 1, at("2024-01-01"), 1),
        (2, 1, at("2024-03-01"), 1),
        (1, 1, at("2024-04-01"), 2),
    ]
    scored_df = score_open_periods(
        table(spark, schema, rows), employee_tracking("dept_id"), BATCH_COLUMN
    )
    assert values(scored_df.orderBy("score"), "emp_id") == [1, 2]


def test_model_learns_from_small_training_set(spark):
    def compute_scores(num_positives):
        rows = [(emp_id, 1, at("2024-01-01"), 1) for emp_id in range(6)]
        rows += [
            (emp_id, 1, at("2024-01-01 09:00") if emp_id < num_positives else None, 2)
            for emp_id in range(6)
        ]
        rows += [(9, 1, at("2024-01-01"), 2), (9, 1, None, 3)]
        snapshots_df = table(
            spark, "emp_id int, dept_id int, seen_at timestamp_ntz, batch_no int", rows
        )
        scored_df = score_open_periods(
            snapshots_df, employee_tracking("dept_id"), BATCH_COLUMN
        )
        return values(scored_df.where("emp_id = 9"), "score")

    assert (
        compute_scores(num_positives=0)
        < [0.3]
        < [0.7]
        < compute_scores(num_positives=6)
    )


def test_daily_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, folder
):
    task_expr = "coalesce(nullif(upper(trim(activity, ' ')), ''), 'NONE')"
    counts = Counter(
        run_duckdb_query(
            folder, f"SELECT {task_expr}, worked_at::DATE FROM time_entries"
        )[1]
    )
    training_days = [
        date(2022, 1, 1) + timedelta(days=offset) for offset in range(1004)
    ]
    tasks = {task for task, day in counts if day in set(training_days)}
    history = defaultdict(list)
    for task in tasks:
        for day in training_days:
            history[task, day.weekday()].append(counts[task, day])

    forecast = forecast_daily_fact_rows(spark, str(folder)).collect()
    assert len(forecast) == len({row[:2] for row in forecast}) == 92 * len(tasks)
    forecast_error = baseline_error = 0
    for task, day, actual, predicted in forecast:
        assert actual == counts[task, day] and predicted >= 0
        weekday_counts = history[task, day.weekday()]
        forecast_error += abs(actual - predicted)
        baseline_error += abs(actual - sum(weekday_counts) / len(weekday_counts))
    assert forecast_error <= 1.05 * baseline_error


def test_forecast_ignores_outlier_day_and_holdout_data(spark):
    monday_rows = [
        ("a", at("2024-01-01") + timedelta(weeks=week)) for week in range(9)
    ] * 2
    outlier_rows = [("a", at("2024-02-26"))] * 500
    holdout_rows = [("a", at("2024-03-05")), ("b", at("2024-03-05"))]
    df = table(
        spark, "task string, t timestamp_ntz", monday_rows + outlier_rows + holdout_rows
    )
    date_bounds = date(2024, 1, 1), date(2024, 3, 3), date(2024, 3, 5)
    expected = [("a", date(2024, 3, 4), 0, 2.0), ("a", date(2024, 3, 5), 1, 0.0)]
    assert bag(forecast_daily_rows(df, "task", "t", *date_bounds)) == bag(expected)
