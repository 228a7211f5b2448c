"""Tests for the streaming jobs that maintain the staffing tables, using small synthetic inputs."""

from datetime import timedelta
from decimal import Decimal

import pytest

from spanhouse.jobs.loading import streams
from spanhouse.spec import DATE_DIMENSION, KEY
from spanhouse.streaming.arrivals import Schedule, read_parquet_stream
from tests.helpers import at, bag, table, values

CHECK_SCHEMA = "emp_id bigint, project_id bigint, duty string, seen_at timestamp_ntz"


def timestamp_at_offset(days, seconds=0):
    return at("2024-01-01") + timedelta(days, seconds)


@pytest.fixture
def arriving(spark, tmp_path):
    def create_stream(name, schema, rows):
        table(spark, schema, rows).coalesce(1).write.parquet(str(tmp_path / name))
        return read_parquet_stream(spark, str(tmp_path / name), schema)

    return create_stream


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


def test_bookings_are_rounded_before_deduplication(warehouse, arriving, schedule):
    schema = "entry_id int, emp_id int, project_id int, hours_worked decimal(5,2), worked_at date"
    rows = [(1, 1, 1, Decimal(hours), None) for hours in ("7.25", "7.34", "-0.05")]
    streams.stream_booking_fact(
        arriving("in", schema, rows), warehouse, schedule
    ).awaitTermination()
    efforts = values(warehouse.read("booking_fact"), "effort")
    assert sorted(efforts) == [Decimal("-0.1"), Decimal("7.3")]


def test_date_dimension_uses_both_sources_and_excludes_spent_on(
    warehouse, arriving, schedule
):
    entries_df = arriving(
        "entries",
        "worked_at date, approved_at date",
        [(timestamp_at_offset(0), timestamp_at_offset(1))],
    )
    schema = "spent_on date, filed_at date, paid_at date"
    claims_df = arriving(
        "claims", schema, [(timestamp_at_offset(9), timestamp_at_offset(2), None)]
    )
    streams.stream_date_dimension(
        entries_df, claims_df, warehouse, schedule
    ).awaitTermination()
    dates = values(warehouse.read(DATE_DIMENSION), "full_date_arabic")
    assert sorted(dates) == ["01/01/2024", "02/01/2024", "03/01/2024"]


def test_gap_over_45_days_starts_new_assignment(warehouse, arriving, schedule):
    assignments = streams.live_assignments(warehouse)
    rows = [
        (1, 2, "a", timestamp_at_offset(0)),
        (1, 2, "b", timestamp_at_offset(45)),
        (1, 2, "b", timestamp_at_offset(90, 1)),
    ]
    assignments.follow(
        arriving("checks", CHECK_SCHEMA, rows), schedule
    ).awaitTermination()
    expected = [
        (1, 2, timestamp_at_offset(0), timestamp_at_offset(45), 2),
        (1, 2, timestamp_at_offset(90, 1), timestamp_at_offset(90, 1), 1),
    ]
    assert bag(assignments.read()) == bag(expected)


def test_live_roster_treats_empty_duty_as_null(spark, warehouse):
    roster = streams.live_roster(warehouse)
    roster.merge(
        table(
            spark,
            CHECK_SCHEMA,
            [(1, 2, "", timestamp_at_offset(5)), (1, 2, None, timestamp_at_offset(0))],
        ),
        "first",
    )
    assert bag(roster.read().drop(KEY)) == bag(
        [(1, 2, None, timestamp_at_offset(0), timestamp_at_offset(5))]
    )


def test_live_staff_breaks_timestamp_ties_by_latest_batch(spark, warehouse):
    schema = "emp_id int, dept_id int, salary int, job_title string, seen_at date, batch_no int"
    rows = [
        (1, 9, 9, "z", timestamp_at_offset(1), 1),
        (1, 2, 2, "b", timestamp_at_offset(1), 2),
        (1, 3, 3, "c", timestamp_at_offset(0), 3),
    ]
    staff = streams.live_staff(warehouse)
    staff.merge(table(spark, schema, rows), "first")
    assert bag(staff.read().select("dept_id", "salary", "job_title")) == bag(
        [(2, 2, "b")]
    )
