"""Tests for initial and incremental loads on a small staff dataset."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spanhouse import (
    ColumnSpec,
    InvalidSpec,
    LayoutMismatch,
    LoadSpec,
    Number,
    ParquetStore,
    StoreError,
    Text,
    ValuesDoNotFit,
    load,
    load_table,
    load_with_quarantine,
    plan_load,
)
from spanhouse.layout import describe
from spanhouse.plans.additions import build_fact, merge_fact
from spanhouse.plans.quarantine import REASON
from spanhouse.spec import DATE_DIMENSION, KEY
from tests.helpers import (
    assert_dense_keys,
    at,
    bag,
    read_files_recursively,
    setting,
    table,
    values,
)

SCHEMA = "emp_id bigint, dept string, salary decimal(8,2), seen_at timestamp_ntz"

INITIAL_ROWS = [
    (1, "SALES", Decimal("100.50"), at("2024-01-31 09:00")),
    (1, "OPS", Decimal("100.50"), at("2024-02-29 09:00")),
    (1, "SALES", Decimal("120.00"), at("2024-05-05 09:00")),
    (2, None, Decimal("80.49"), at("2024-02-29 17:30")),
    (2, None, Decimal("80.49"), at("2024-02-29 17:30")),
    (3, "OPS", Decimal("90.00"), None),
]
INCREMENTAL_ROWS = [
    (1, "SALES", Decimal("120.00"), at("2024-09-15 08:00")),
    (4, "OPS", Decimal("70.00"), at("2024-09-15 12:00")),
    (4, "OPS", Decimal("70.00"), at("2024-09-15 12:00")),
]

DEPT = ColumnSpec("dept", type=Text(10))
FACT_COLUMNS = "emp_id", DEPT, ColumnSpec("salary", type=Number(22)), "seen_at"
FACT = LoadSpec.fact("pay", *FACT_COLUMNS)


@pytest.fixture
def first(spark):
    return table(spark, SCHEMA, INITIAL_ROWS)


@pytest.fixture
def both(spark):
    return table(spark, SCHEMA, INITIAL_ROWS + INCREMENTAL_ROWS)


def test_dimension_reload_appends_extended_periods_and_keeps_existing_rows(
    warehouse, first, both
):
    spec = LoadSpec.dimension("staff", "emp_id", "dept", "seen_at", sorted_keys=True)
    results = [load(df, warehouse, spec) for df in (first, both, both)]
    assert [(result.outcome, result.rows_added) for result in results] == [
        ("created", 4),
        ("merged", 2),
        ("merged", 0),
    ]
    assert bag(warehouse.read("staff")) == bag(
        [
            (1, 1, "OPS", at("2024-02-29 09:00"), at("2024-02-29 09:00")),
            (2, 1, "SALES", at("2024-01-31 09:00"), at("2024-05-05 09:00")),
            (3, 2, None, at("2024-02-29 17:30"), at("2024-02-29 17:30")),
            (4, 3, "OPS", None, None),
            (5, 1, "SALES", at("2024-01-31 09:00"), at("2024-09-15 08:00")),
            (6, 4, "OPS", at("2024-09-15 12:00"), at("2024-09-15 12:00")),
        ]
    )
    assert warehouse.tables() == ["staff"]


def test_fact_load_keeps_date_dimension_in_sync(warehouse, first, both):
    assert [load(df, warehouse, FACT).rows_added for df in (first, both)] == [6, 3]
    assert_dense_keys(warehouse.read("pay"))
    assert bag(warehouse.read(DATE_DIMENSION)) == bag(
        [
            (1, "31/01/2024", "WED", "01", "JANUARY  ", "JAN", "2024", "4"),
            (2, "29/02/2024", "THU", "02", "FEBRUARY ", "FEB", "2024", "5"),
            (3, "05/05/2024", "SUN", "05", "MAY      ", "MAY", "2024", "1"),
            (4, "15/09/2024", "SUN", "09", "SEPTEMBER", "SEP", "2024", "1"),
        ]
    )


def test_reloads_are_append_only_and_idempotent(warehouse, first, both):
    load(first, warehouse, FACT)
    files_after_initial_load = read_files_recursively(warehouse.root.path)
    load(both, warehouse, FACT)
    files_after_reload = read_files_recursively(warehouse.root.path)
    load(both, warehouse, FACT)
    assert files_after_initial_load.items() < files_after_reload.items()
    assert read_files_recursively(warehouse.root.path) == files_after_reload


def test_rows_with_nulls_are_reinserted_without_null_safe_matching(
    warehouse, first, both
):
    fact_spec = LoadSpec.fact("pay", *FACT_COLUMNS, null_safe=False)
    dimension_spec = LoadSpec.dimension(
        "staff", "emp_id", "dept", "seen_at", null_safe=False
    )
    assert [load(df, warehouse, fact_spec).rows_added for df in (first, both)] == [6, 6]
    assert [load(df, warehouse, dimension_spec).rows_added for df in (first, both)] == [
        4,
        4,
    ]


def test_period_columns_replace_date_column_regardless_of_alias(
    spark, warehouse, first
):
    load(
        first,
        warehouse,
        LoadSpec.dimension("staff", ColumnSpec("seen_at", "dept"), DEPT),
    )
    reopened = ParquetStore(spark, warehouse.root.path)
    assert describe(reopened.read("STAFF").schema) == (
        "srg_key bigint, start_date timestamp_ntz, end_date timestamp_ntz, dept string(10)"
    )


@pytest.mark.parametrize(
    ("spec", "error"),
    [
        (LoadSpec.dimension("t", "emp_id", "dept"), InvalidSpec),
        (LoadSpec.dimension("t", "seen_at"), InvalidSpec),
        (
            LoadSpec.dimension("t", "dept", "seen_at", ColumnSpec("seen_at", "again")),
            InvalidSpec,
        ),
        (
            LoadSpec.dimension("t", ColumnSpec("dept", "END_DATE"), "seen_at"),
            InvalidSpec,
        ),
        (LoadSpec.fact("t", "nowhere"), InvalidSpec),
        (LoadSpec.fact("t", ColumnSpec("emp_id", KEY)), InvalidSpec),
        (LoadSpec.fact("t", ColumnSpec("seen_at", type=Number(20))), InvalidSpec),
        (
            LoadSpec.fact("t", ColumnSpec("dept", type=Text(3)), "seen_at"),
            ValuesDoNotFit,
        ),
        (
            LoadSpec.dimension("t", ColumnSpec("dept", type=Number(9)), "seen_at"),
            ValuesDoNotFit,
        ),
    ],
)
def test_rejected_load_writes_nothing(warehouse, first, spec, error):
    with pytest.raises(error):
        load(first, warehouse, spec)
    assert read_files_recursively(warehouse.root.path) == {}


def test_schema_check_rejects_mismatches_but_ignores_case(
    spark, warehouse, first, both
):
    load(first, warehouse, LoadSpec.fact("t", "emp_id", DEPT))
    reopened = ParquetStore(spark, warehouse.root.path)
    for columns in (
        ["emp_id"],
        [DEPT, "emp_id"],
        ["emp_id", ColumnSpec("dept", type=Text(11))],
        [ColumnSpec("emp_id", type=Number(22)), DEPT],
        [ColumnSpec("emp_id", "person"), DEPT],
    ):
        with pytest.raises(LayoutMismatch):
            load(both, reopened, LoadSpec.fact("t", *columns))
    assert load(both, reopened, LoadSpec.fact("T", "EMP_ID", DEPT)).rows_added == 2
    assert reopened.read("t").columns == [KEY, "emp_id", "dept"]


@pytest.mark.parametrize("written", ["days", "rows"])
def test_rerun_completes_partially_committed_load(
    spark, warehouse, first, both, written
):
    load(first, warehouse, FACT)
    getattr(plan_load(both, warehouse, FACT), written).commit()
    reopened = ParquetStore(spark, warehouse.root.path)
    load(both, reopened, FACT)
    assert (reopened.read("pay").count(), reopened.read(DATE_DIMENSION).count()) == (
        9,
        4,
    )
    assert_dense_keys(reopened.read("pay"))
    assert_dense_keys(reopened.read(DATE_DIMENSION))


def test_stale_plan_fails_to_commit_after_concurrent_load(warehouse, first, both):
    stale_plan = plan_load(both, warehouse, FACT)
    load(first, warehouse, FACT)
    files_before = read_files_recursively(warehouse.root.path)
    with pytest.raises(StoreError, match="run it again"):
        stale_plan.commit()
    assert read_files_recursively(warehouse.root.path) == files_before


def test_full_load_of_partitioned_table_assigns_keys_by_file_position(
    spark, warehouse, tmp_path
):
    df = spark.range(5000).select("id", (F.col("id") % 3).cast("int").alias("part"))
    writer = df.write.option("parquet.block.size", 1024).partitionBy("part")
    writer.parquet(str(tmp_path / "some sources" / "Numbers.parquet"))
    sources = ParquetStore(spark, str(tmp_path / "some sources"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1024"):
        result = load_table(
            sources, "numbers", warehouse, LoadSpec.fact("f", "id", "part")
        )
    assert result.keys == range(1, 5001)
    assert_dense_keys(warehouse.read("f"))
    assert bag(warehouse.read("f").drop(KEY)) == bag(df)


def test_quarantine_stores_raw_invalid_rows_and_is_idempotent(warehouse, first, both):
    spec = LoadSpec.fact("pay", ColumnSpec("dept", type=Text(3)), "seen_at")
    load_with_quarantine(first, warehouse, spec)
    load_with_quarantine(both, warehouse, spec)
    files_before = read_files_recursively(warehouse.root.path)
    load_with_quarantine(both, warehouse, spec)
    assert read_files_recursively(warehouse.root.path) == files_before

    quarantine_df = warehouse.read("pay_quarantine")
    assert bag(quarantine_df.drop(REASON)) == bag(
        row for row in INITIAL_ROWS + INCREMENTAL_ROWS if row[1] == "SALES"
    )
    assert set(values(quarantine_df, REASON)) == {"too_long"}
    assert warehouse.read("pay").count() == 6
    days = values(warehouse.read(DATE_DIMENSION), "full_date_arabic")
    assert sorted(days) == ["15/09/2024", "29/02/2024"]


ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "a", "a "]))
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(stored=ROWS_STRATEGY, offered=ROWS_STRATEGY)
def test_merge_inserts_new_rows_with_duplicates_and_skips_existing_rows(
    spark, stored, offered
):
    fact_df = build_fact(table(spark, "n int, t string", stored), ["n", "t"])
    merged_df = merge_fact(
        table(spark, "n int, t string", offered), fact_df, ["n", "t"]
    )
    assert bag(merged_df.drop(KEY)) == bag(
        stored + [row for row in offered if row not in stored]
    )
    assert bag(fact_df) <= bag(merged_df)
    assert_dense_keys(merged_df)
