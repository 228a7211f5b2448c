"""Streaming loads that update the staffing tables from incoming files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spanhouse.jobs.staffing import ROSTER_NATURAL_KEY, employee_tracking
from spanhouse.sources.parquet import ParquetStore
from spanhouse.sources.store import Store
from spanhouse.spec import ColumnSpec, LoadSpec, Number
from spanhouse.streaming.arrivals import Schedule
from spanhouse.streaming.inserts import stream_days, stream_fact
from spanhouse.streaming.upserts import (
    StreamingDimension,
    StreamingLatestState,
    StreamingSessions,
)

BOOKING_FACT = LoadSpec.fact(
    "booking_fact",
    "entry_id",
    "emp_id",
    "project_id",
    ColumnSpec("hours_worked", "effort", Number(5, 1)),
    "worked_at",
)

# An employee not seen on a roster for longer than this is considered to have left it.
BOOKING_WATERMARK_DELAY = timedelta(days=45)


def stream_booking_fact(
    entries_df: DataFrame, warehouse: Store, config: Schedule
) -> StreamingQuery:
    """Stream deduplicated time entries into the booking fact table."""
    return stream_fact(entries_df, warehouse, BOOKING_FACT, config)


def stream_date_dimension(
    entries_df: DataFrame, claims_df: DataFrame, warehouse: Store, config: Schedule
) -> StreamingQuery:
    """Stream new dates from time entries and expense claims into the date dimension."""
    date_streams = [
        entries_df.select("worked_at", "approved_at"),
        claims_df.select("filed_at", "paid_at"),
    ]
    return stream_days(date_streams, warehouse, config)


def live_roster(warehouse: ParquetStore) -> StreamingDimension:
    """Return a streaming dimension with one period per member, extended by roster checks."""
    return StreamingDimension(warehouse, "live_roster", ROSTER_NATURAL_KEY, "seen_at")


def live_staff(warehouse: ParquetStore) -> StreamingLatestState:
    """Track each employee's latest department, salary and job title from staff snapshots."""
    return StreamingLatestState(
        warehouse, "live_staff", employee_tracking("dept_id", "salary", "job_title")
    )


def live_assignments(warehouse: ParquetStore) -> StreamingSessions:
    """Sessionize roster checks into continuous assignments per employee and project."""
    key_columns = "emp_id", "project_id"
    return StreamingSessions(
        warehouse, "live_assignments", key_columns, "seen_at", BOOKING_WATERMARK_DELAY
    )
