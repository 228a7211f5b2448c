"""Tests that the loader is not tied to staffing data, using orders, line items and events."""

import pytest

from spanhouse import LoadSpec, ParquetStore, export_table, load, load_table
from spanhouse.sources.csv import read_csv
from tests.helpers import bag, run_duckdb_query

EARLY_ORDERS_FILTER = "o_orderdate < '1999-01-01'"


@pytest.fixture
def sources(spark, sample_dir):
    return ParquetStore(spark, str(sample_dir))


def test_order_periods_get_surrogate_keys_in_load_order(sources, warehouse, sample_dir):
    spec = LoadSpec.dimension(
        "d", "o_custkey", "o_orderstatus", "o_orderdate", sorted_keys=True
    )
    load(sources.read("orders").filter(EARLY_ORDERS_FILTER), warehouse, spec)
    load_table(sources, "orders", warehouse, spec)
    periods_sql = "SELECT o_custkey, o_orderstatus, min(o_orderdate), max(o_orderdate) FROM orders"
    _, expected = run_duckdb_query(
        sample_dir,
        f"""
        WITH early AS ({periods_sql} WHERE {EARLY_ORDERS_FILTER} GROUP BY 1, 2),
             later AS ({periods_sql} GROUP BY 1, 2 EXCEPT FROM early)
        SELECT row_number() OVER (ORDER BY load_no, o_custkey, o_orderstatus), * EXCLUDE (load_no)
        FROM (SELECT 1 AS load_no, * FROM early UNION ALL SELECT 2, * FROM later)
        """,
    )
    assert bag(warehouse.read("d")) == bag(expected)


def test_second_fact_adds_only_missing_dates_to_date_dimension(sources, warehouse):
    orders_spec = LoadSpec.fact("orders", "o_orderkey", "o_orderdate")
    items_spec = LoadSpec.fact("items", "l_orderkey", "l_shipdate")
    assert load_table(sources, "orders", warehouse, orders_spec).days.rows_added == 1094
    assert (
        load_table(sources, "lineitem", warehouse, items_spec).days.rows_added == 1291
    )


def test_export_round_trips_fractional_seconds_floats_and_json(
    spark, sources, tmp_path
):
    events_df = sources.read("events")
    path = export_table(sources, "events", str(tmp_path))
    assert bag(read_csv(spark, path, events_df.schema)) == bag(events_df)
