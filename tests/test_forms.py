"""Tests for validating and running load forms."""

import shutil
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spanhouse import ParquetStore, run_forms, validate_forms
from spanhouse.jobs.loading.forms import (
    draft_load_forms,
    load_warehouse_from_forms,
    validate_load_forms,
)
from spanhouse.jobs.statements import read_job_statement
from spanhouse.plans.forms import FORM_SCHEMA, FormOutcome, draft_form
from spanhouse.spec import DATE_DIMENSION, KEY
from tests.helpers import assert_dense_keys, at, bag, run_duckdb_query, table, values

VALID_FORM = {
    "source_table": "people",
    "target_table": "dim",
    "fact_box": None,
    "picked_columns": ["id", "Name", "SEEN"],
    "new_names": ["id", "name", "seen"],
    "new_types": ["NUMBER", "VARCHAR2", "DATE"],
    "new_sizes": ["9", "20", "0"],
}

INVALID_PRECISIONS = ["0", "39", "3,4", " 9", "9,", ""]
INVALID_LENGTHS = ["4001", "2,1", "٢", "9" * 30]

VALIDATION_CASES = [
    ({}, None),
    ({"new_names": ["id", "name", "id"]}, None),
    ({"new_sizes": ["038,38", "4000", "anything"]}, None),
    ({"fact_box": "Fact", "new_names": ["start_date", "end_date", "seen"]}, None),
    ({"new_sizes": ["9"]}, "uneven_lists"),
    ({"new_names": ["id", None, "seen"]}, "uneven_lists"),
    (
        dict.fromkeys(["picked_columns", "new_names", "new_types", "new_sizes"], []),
        "uneven_lists",
    ),
    ({"source_table": "nobody", "target_table": "1"}, "unknown_source"),
    ({"target_table": "dim\n"}, "bad_name"),
    ({"new_names": ["id", "name", "é"]}, "bad_name"),
    ({"new_types": ["number", "VARCHAR2", "DATE"]}, "bad_type"),
    ({"new_types": ["DATE", "VARCHAR2", "DATE"]}, "bad_type"),
    ({"new_types": ["NUMBER", "VARCHAR2", "NUMBER"]}, "bad_type"),
    *(({"new_sizes": [size, "20", "0"]}, "bad_size") for size in INVALID_PRECISIONS),
    *(({"new_sizes": ["9", size, "0"]}, "bad_size") for size in INVALID_LENGTHS),
    (
        {"new_types": ["NUMBER", *["VARCHAR2"] * 2], "new_sizes": ["9"] * 3},
        "bad_dimension",
    ),
    (
        {"fact_box": "fact", "new_names": ["START_DATE", "name", "seen"]},
        "repeated_name",
    ),
    ({"fact_box": "Fact", "new_names": ["id", "name", "ID"]}, "repeated_name"),
]


def make_forms_df(spark, overrides):
    rows = [
        (i, *(VALID_FORM | override).values()) for i, override in enumerate(overrides)
    ]
    return table(spark, FORM_SCHEMA, rows)


def test_validation_reports_first_error_per_form(spark):
    types = {"ID": "NUMBER", "NAME": "VARCHAR2", "SEEN": "DATE"}
    columns = [("PEOPLE", *column) for column in types.items()]
    catalog_df = table(
        spark, "table_name string, column_name string, data_type string", columns
    )
    validated_df = validate_forms(
        make_forms_df(spark, [override for override, _ in VALIDATION_CASES]), catalog_df
    )
    assert values(validated_df.orderBy("form_no"), "problem") == [
        error for _, error in VALIDATION_CASES
    ]


def test_draft_form_infers_smallest_lossless_sizes(spark, warehouse):
    rows = [
        (-120, Decimal("0.50"), "ไทย", None, 0.1, at("2024-01-01")),
        (7, *[None] * 5),
    ]
    schema = "n bigint, d decimal(9,2), t string, unused string, f double, seen timestamp_ntz"
    warehouse.append("source", table(spark, schema, rows))
    form_df = draft_form(warehouse.read("source"), "source")
    assert form_df.first().new_sizes == ["3", "2,2", "9", "1", "0", "0"]
    assert run_forms(warehouse, warehouse, form_df) == [FormOutcome(1, "created", 2)]
    assert bag(warehouse.read("source_fact").drop(KEY)) == bag(rows)


def test_drafts_for_all_sources_pass_catalog_validation(spark, awkward_dir):
    drafts_df = draft_load_forms(spark, str(awkward_dir))
    validated_df = validate_forms(
        drafts_df, ParquetStore(spark, str(awkward_dir)).read("source_columns")
    )
    assert values(validated_df, "problem") == [None] * 6


class FailBeforeFactStore(ParquetStore):
    def append_after(self, before_append, table, df):
        def run_then_fail():
            before_append()
            raise ConnectionError("stopped on purpose")

        return super().append_after(
            run_then_fail if table == "fact" else before_append, table, df
        )


def test_rerun_after_failure_completes_all_loads(spark, warehouse, tmp_path):
    sources = ParquetStore(spark, str(tmp_path / "sources"))
    people = [(1, "a", at("2024-01-01")), (1, "a", at("2024-01-02"))]
    sources.append(
        "people", table(spark, "id int, name string, seen timestamp_ntz", people)
    )
    forms_df = make_forms_df(
        spark, [{"fact_box": "Fact", "target_table": "fact"}, {"new_sizes": []}, {}]
    )
    with pytest.raises(ConnectionError):
        run_forms(sources, FailBeforeFactStore(spark, warehouse.root.path), forms_df)
    results = run_forms(sources, warehouse, forms_df)
    assert [result.outcome for result in results] == ["created", "refused", "merged"]
    row_counts = {name: warehouse.read(name).count() for name in warehouse.tables()}
    assert row_counts == {DATE_DIMENSION: 2, "dim": 1, "fact": 2}


def test_form_reads_rows_appended_to_its_source_by_earlier_form(spark, warehouse):
    for name, person_id in (("people", 1), ("newcomers", 2)):
        rows = [(person_id, "a", at("2024-01-01"))]
        warehouse.append(
            name, table(spark, "id int, name string, seen timestamp_ntz", rows)
        )
    run_forms(warehouse, warehouse, make_forms_df(spark, [{}]))
    columns = ["id", "name", "end_date"]
    downstream_form = {
        "source_table": "DIM",
        "target_table": "copy",
        "picked_columns": columns,
    }
    forms_df = make_forms_df(spark, [{"source_table": "newcomers"}, downstream_form])
    assert [
        result.rows_added for result in run_forms(warehouse, warehouse, forms_df)
    ] == [1, 2]


# Each entry is source table, target table, fact_box, then "column name type size" per column.
UNUSUAL_FORMS = [
    (
        "staff_snapshots",
        "a",
        "Fact",
        "fte count VARCHAR2 12",
        "salary select VARCHAR2 9",
    ),
    (
        "staff_snapshots",
        "a",
        "Fact",
        "dept_id count VARCHAR2 12",
        "salary select VARCHAR2 9",
    ),
    (
        "staff_snapshots",
        "A",
        "Fact",
        "salary COUNT VARCHAR2 12",
        "seen_at select VARCHAR2 9",
    ),
    (
        "staff_snapshots",
        "a",
        "Fact",
        "fte count VARCHAR2 13",
        "salary select VARCHAR2 9",
    ),
    ("staff_snapshots", "b", "Fact", "salary pay VARCHAR2 8"),
    ("staff_snapshots", "b", "Fact", "fte share NUMBER 38,2"),
    ("staff_snapshots", "b", "Fact", "emp_id id NUMBER 18"),
    ("staff_snapshots", "b", "Fact", "emp_id user NUMBER 19", "fte share FLOAT 22"),
    ("roster_checks", "c", None, "seen_at day DATE 0", "seen_at day VARCHAR2 9"),
    ("time_entries", "c", None, "worked_at x DATE 7", "approved_at day VARCHAR2 9"),
    ("time_entries", "d", None, "hours_worked hours NUMBER 3", "worked_at t DATE 0"),
]


@pytest.fixture
def unusual_dir(awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "unusual")
    schema = pq.read_schema(data_dir / "load_forms.parquet")
    forms = [
        dict(
            zip(
                schema.names,
                (form_no, source, target, fact_box, *zip(*map(str.split, columns))),
            )
        )
        for form_no, (source, target, fact_box, *columns) in enumerate(UNUSUAL_FORMS)
    ]
    pq.write_table(pa.Table.from_pylist(forms, schema), data_dir / "load_forms.parquet")
    return data_dir


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "unusual_dir"])
def test_warehouse_matches_row_by_row_reference_load(spark, warehouse, request, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = load_warehouse_from_forms(spark, str(data_dir), warehouse.root.path)
    outcomes, expected_tables, days = run_reference_load(data_dir)
    assert bag(report_df) == bag(outcomes)
    assert warehouse.tables() == sorted([*expected_tables, DATE_DIMENSION])
    assert sorted(values(warehouse.read(DATE_DIMENSION), "full_date_arabic")) == sorted(
        days
    )
    for name, rows in expected_tables.items():
        assert bag(warehouse.read(name).drop(KEY)) == bag(rows)
        assert_dense_keys(warehouse.read(name))


def run_reference_load(data_dir):
    """Run the load forms in pure Python and return the outcomes, rows per table and fact dates."""
    errors = dict(
        run_duckdb_query(data_dir, read_job_statement(validate_load_forms))[1]
    )
    outcomes = []
    tables = {}
    schemas = {}
    days = set()
    for form in (
        pq.read_table(data_dir / "load_forms.parquet").sort_by("form_no").to_pylist()
    ):
        target, types, sizes = (
            form["target_table"].lower(),
            form["new_types"],
            form["new_sizes"],
        )
        is_fact = form["fact_box"] == "Fact"
        names = [
            n.lower()
            for n, t in zip(form["new_names"], types)
            if is_fact or t != "DATE"
        ]
        schema = (
            names,
            types,
            [size for size, dtype in zip(sizes, types) if dtype != "DATE"],
        )
        outcomes.append((form["form_no"], "refused", 0))
        if errors[form["form_no"]] or schemas.get(target, schema) != schema:
            continue
        source = pq.read_table(
            data_dir / f"{form['source_table'].lower()}.parquet"
        ).to_pylist()
        raw = [[row[name.lower()] for name in form["picked_columns"]] for row in source]
        try:
            incoming_rows = [tuple(map(converted, row, types, sizes)) for row in raw]
        except (ValueError, InvalidOperation):
            continue
        if is_fact:
            days |= {
                f"{value:%d/%m/%Y}"
                for row in raw
                for value in row
                if hasattr(value, "day")
            }
        else:
            incoming_rows = to_periods(incoming_rows, types.index("DATE"))
        existing_rows = set(tables.get(target, []))
        new_rows = [row for row in incoming_rows if row not in existing_rows]
        outcomes[-1] = (
            form["form_no"],
            "merged" if target in tables else "created",
            len(new_rows),
        )
        tables[target], schemas[target] = tables.get(target, []) + new_rows, schema
    return outcomes, tables, days


def converted(value, type_name, size):
    if value is None or value == "":
        return None
    if type_name == "NUMBER":
        precision, scale = map(int, f"{size},0".split(",")[:2])
        if not str(value).isascii() or not Decimal(value).is_finite():
            raise ValueError(value)
        return Decimal(value).quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(precision)
        )
    if type_name == "VARCHAR2":
        value = to_text(value)
        if len(value.encode()) > int(size):
            raise ValueError(value)
    return value


def to_text(value):
    if hasattr(value, "day"):
        return f"{value:%d-%b-%y}".upper()
    if isinstance(value, str):
        return value
    if not abs(value) < 1e28:
        raise ValueError(value)
    rounded = Decimal(str(abs(value))).quantize(
        Decimal("1e-10"), ROUND_HALF_UP, Context(38)
    )
    trimmed = f"{rounded:f}".strip("0").removesuffix(".")
    return ("-" if value < 0 else "") + trimmed if trimmed else "0"


def to_periods(rows, date_index):
    dates_by_key = defaultdict(list)
    for row in rows:
        dates_by_key[row[:date_index], row[date_index + 1 :]] += filter(
            None, [row[date_index]]
        )
    return [
        (*prefix, min(dates, default=None), max(dates, default=None), *suffix)
        for (prefix, suffix), dates in dates_by_key.items()
    ]
