"""Tests for the CLI, from source inspection to CSV export."""

import json
from datetime import date

import pytest

from spanhouse import ColumnSpec, InvalidSpec, Number, Text
from spanhouse.cli import main, parse_column
from tests.helpers import table


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_parses_column_with_optional_name_and_type():
    assert parse_column("a") == ColumnSpec("a")
    assert parse_column("a:b:number(9,2)") == ColumnSpec("a", "b", Number(9, 2))
    assert parse_column("a::VARCHAR2(5)") == ColumnSpec("a", None, Text(5))
    with pytest.raises(InvalidSpec):
        parse_column("a:b:VARCHAR2(5,1)")


def test_load_and_export_end_to_end(run, sample_dir, tmp_path):
    warehouse = tmp_path / "warehouse"
    load_args = "load", sample_dir, "roster_checks", warehouse, "duties"
    assert "roster_checks" in run("tables", sample_dir)
    assert "timestamp_ntz" in run("describe", sample_dir, "roster_checks")
    assert "in role" in run(*load_args, "duty:role:VARCHAR2(1)", "seen_at", status=1)
    assert "would gain" in run(*load_args, "duty:role", "seen_at", "--dry-run")
    assert run("tables", warehouse) == ""
    assert "created" in run(*load_args, "duty:role", "seen_at")
    assert "Member" in run(
        "browse", warehouse, "duties", "--search", "memb", "--sort", "role:desc"
    )
    run("export", warehouse, "duties", tmp_path, "--single-file")
    assert (
        (tmp_path / "DUTIES.csv")
        .read_text()
        .startswith("SRG_KEY,ROLE,START_DATE,END_DATE")
    )


def test_quarantines_invalid_rows(run, sample_dir, tmp_path):
    columns = "claim_id", "claimed_text:claimed:NUMBER(8,2)"
    run(
        "load",
        sample_dir,
        "expense_claims",
        tmp_path,
        "sums",
        *columns,
        "--fact",
        "--quarantine"
    )
    assert run("tables", tmp_path) == "sums\nsums_quarantine\n"


def test_streaming_dimension_exports_only_current_periods(spark, run, tmp_path):
    schema = "pay double, seen date"
    input_dir = tmp_path / "inbox"
    warehouse = tmp_path / "warehouse"
    options = "--schema", schema, "--checkpoint", tmp_path / "progress"
    for record in ((9.6, date(2024, 5, 5)), (10.4, date(2024, 1, 1))):
        table(spark, schema, [record]).write.mode("append").parquet(str(input_dir))
        run("follow", input_dir, warehouse, "pay", "pay::NUMBER(3)", "seen", *options)
    run("export", warehouse, "pay", tmp_path, "--single-file")
    assert (tmp_path / "PAY.csv").read_text().splitlines()[1:] == [
        "1,10,2024-01-01,2024-05-05"
    ]


def test_jobs_are_listed_and_run_by_name(spark, run, sample_dir, tmp_path):
    assert "period_gaps: Find when" in run("jobs")
    run("run", "validate_load_forms", sample_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["form_no", "problem"]
    assert "no job" in run("run", "nothing", sample_dir, status=1)
