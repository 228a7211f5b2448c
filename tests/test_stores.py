"""Tests for Parquet stores, keyed tables and metastore databases."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spanhouse import (
    ColumnSpec,
    LayoutMismatch,
    LoadSpec,
    MetastoreStore,
    ParquetStore,
    StoreError,
    TableNotFound,
    Text,
    load_table,
)
from spanhouse.layout import describe
from spanhouse.sources.keyed import KeyedTable
from spanhouse.spec import DATE_DIMENSION
from tests.helpers import (
    assert_dense_keys,
    at,
    bag,
    read_files_recursively,
    second,
    table,
    values,
)

PEOPLE_SCHEMA = "id bigint, name string, pay decimal(10,2), seen timestamp_ntz"

# Synthetic rows with edge-case values that a partitioned read or a database could drop or alter.
PEOPLE = [
    (None, None, None, None),
    (-(2**63), " padded ", Decimal("-0.05"), second(0)),
    (2**63 - 1, "ไทย 😀 \"'\r\n", Decimal("99999999.99"), at("1922-03-03 08:15")),
    *[(7, "", Decimal("1.50"), at("2023-11-05 01:30"))] * 3,
]


def test_failed_append_leaves_store_unchanged(spark, warehouse):
    warehouse.append("numbers", spark.range(3))
    files_before = read_files_recursively(warehouse.root.path)
    failing_expr = F.when(F.col("id") == 99, F.raise_error("on purpose")).otherwise(
        F.col("id")
    )
    for table_name in ("numbers", "absent"):
        with pytest.raises(PySparkException):
            warehouse.append(
                table_name, spark.range(0, 100, 1, 1).select(failing_expr.alias("id"))
            )
    assert read_files_recursively(warehouse.root.path) == files_before
    assert warehouse.tables() == ["numbers"]


def test_replace_retains_old_files_for_active_readers(spark, warehouse):
    warehouse.append("t", spark.range(3))
    original_df = warehouse.read("t")
    other_store = ParquetStore(spark, warehouse.root.path)
    other_store.replace(
        "t", original_df.select(F.col("id").cast("string").alias("text"))
    )
    other_store.append("t", table(spark, "text string", [("x",)]))
    assert sorted(values(warehouse.read("t"), "text")) == ["0", "1", "2", "x"]
    assert original_df.count() == 3
    assert [Path(folder).name for folder in warehouse.replaced_folders("t")] == [
        "_load=1"
    ]


def test_parquet_store_rejects_invalid_appends_and_reads(spark, warehouse):
    spark.range(3).write.parquet(f"{warehouse.root}/foreign.parquet")
    warehouse.append("own", spark.range(3))
    with pytest.raises(StoreError, match="another tool"):
        warehouse.append("foreign", spark.range(1))
    with pytest.raises(LayoutMismatch):
        warehouse.append("own", spark.range(1).toDF("other"))
    with pytest.raises(TableNotFound):
        warehouse.read("../warehouse/own")


def test_keyed_table_upserts_and_deletes_across_compactions(spark, warehouse):
    keyed_table = KeyedTable(warehouse, "state", ["id"], compact_after=3)
    keyed_table.upsert(
        table(spark, "id int, v string", [(1, "a"), (2, "b"), (None, "c")]), "first"
    )
    states = (
        [(1, None), (None, "c"), (3, "d")],
        [(2, "b"), (3, "e")],
        [(2, "b"), (None, "f")],
    )
    for state in states:
        keyed_table.exchange(
            keyed_table.read(), table(spark, "id int, v string", state)
        )
        assert bag(keyed_table.read()) == bag(state)
    assert bag(ParquetStore(spark, warehouse.root.path).read("state")) == bag(
        states[-1]
    )
    assert load_table(
        warehouse, "state", warehouse, LoadSpec.fact("copy", "v")
    ).keys == range(1, 3)
    assert warehouse.loads("state") == [4, 5]
    assert keyed_table.has_tag("first") and not keyed_table.has_tag("second")


def test_metastore_store_supports_incremental_loads(spark, tmp_path):
    spark.sql(f"CREATE DATABASE cataloged LOCATION '{tmp_path}'")
    store = MetastoreStore(spark, "cataloged")
    spec = LoadSpec.fact("Pay", ColumnSpec("name", type=Text(30)), "seen")
    added_counts = []
    for batch in (PEOPLE[:2], PEOPLE[2:], []):
        store.append("people", table(spark, PEOPLE_SCHEMA, batch))
        added_counts.append(load_table(store, "people", store, spec).rows_added)
    assert added_counts == [2, 4, 0]
    assert store.tables() == [DATE_DIMENSION, "pay", "people"]
    assert "name string(30)" in describe(store.read("pay").schema)
    assert_dense_keys(spark.table("cataloged.pay"))
    with pytest.raises(TableNotFound):
        store.read("nothing")
