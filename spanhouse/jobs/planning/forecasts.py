"""Forecasts, each backtested against actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.functions.conversion import empty_to_null
from spanhouse.jobs.staffing import BATCH_COLUMN, employee_tracking, read
from spanhouse.operators.forecasting import forecast_daily_rows, score_open_periods


def predict_open_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each employee-department period is still active, as none is open-ended."""
    snapshots_df = read(spark, data_dir, "staff_snapshots")
    return score_open_periods(snapshots_df, employee_tracking("dept_id"), BATCH_COLUMN)


def forecast_daily_fact_rows(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2022, 1, 1),
    train_end: date = date(2024, 9, 30),
    forecast_end: date = date(2024, 12, 31),
) -> DataFrame:
    """Forecast daily time entries per task, to size upcoming loads and detect incomplete ones."""
    task = F.coalesce(empty_to_null(F.upper(F.trim("activity"))), F.lit("NONE"))
    entries_df = read(spark, data_dir, "time_entries").withColumn("task", task)
    forecast_df = forecast_daily_rows(
        entries_df, "task", "worked_at", train_start, train_end, forecast_end
    )
    return forecast_df.withColumnRenamed("day", "work_day")
