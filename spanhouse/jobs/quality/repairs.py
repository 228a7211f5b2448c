"""Repair existing tables, read from the warehouse if present and otherwise from the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanhouse.jobs.staffing import ROSTER_NATURAL_KEY, open_warehouse, read
from spanhouse.operators.repairs import (
    COPIES,
    deduplicate_rows,
    drop_superseded,
    rebuild_dates,
    regrain,
    remap_foreign_keys,
)
from spanhouse.session import materialize
from spanhouse.sources.store import Store
from spanhouse.spec import DATE_DIMENSION, KEY


def repair_fact_copies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the claim fact table and return each row with its original ``copies`` count."""
    warehouse = open_warehouse(spark, warehouse_dir)
    deduplicated = materialize(
        deduplicate_rows(_latest(warehouse, "claim_fact", data_dir))
    )
    warehouse.replace("claim_fact", deduplicated.drop(COPIES))
    return deduplicated


def repair_date_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the existing date dimension, dropping duplicate and null dates and fixing weekdays."""
    warehouse = open_warehouse(spark, warehouse_dir)
    dates = _latest(warehouse, DATE_DIMENSION, data_dir, "stored_dates")
    repaired = materialize(rebuild_dates(dates))
    warehouse.replace(DATE_DIMENSION, repaired.drop(COPIES))
    return repaired


def compact_superseded_periods(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the roster without periods contained in others, and map old keys to surviving keys."""
    warehouse = open_warehouse(spark, warehouse_dir)
    compacted = drop_superseded(
        _latest(warehouse, "roster_dim", data_dir), ROSTER_NATURAL_KEY
    )
    warehouse.replace("compact_roster_key_map", compacted.key_map)
    warehouse.replace("compact_roster_dim", compacted.dimension)
    return warehouse.read("compact_roster_key_map")


def relink_fact_after_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Drop superseded roster periods and remap the shifts' foreign keys to the surviving periods.

    The shift fact table is written first, so a failure between writes leaves no orphaned rows.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    shifts = _latest(warehouse, "shift_fact", data_dir)
    compacted = drop_superseded(
        _latest(warehouse, "roster_dim", data_dir), ROSTER_NATURAL_KEY
    )
    remapped = materialize(
        remap_foreign_keys(
            shifts, "roster_key", compacted.key_map.select(KEY, "kept_key")
        )
    )
    warehouse.replace("shift_fact", remapped.select(*shifts.columns))
    warehouse.replace("roster_dim", compacted.dimension)
    return remapped


def regrain_stored_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the roster at employee-project grain, along with a mapping from old keys to new keys.

    Old roster checks are purged, so periods are derived from the dimension rather than a reload.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    teams = regrain(
        _latest(warehouse, "roster_dim", data_dir), ["emp_id", "project_id"]
    )
    warehouse.replace("team_key_map", teams.key_map)
    warehouse.replace("team_dim", teams.dimension)
    return warehouse.read("team_dim")


def _latest(
    warehouse: Store, table: str, data_dir: str, fallback_table: str | None = None
) -> DataFrame:
    existing_df = warehouse.find(table)
    return (
        read(warehouse.spark, data_dir, fallback_table or table)
        if existing_df is None
        else existing_df
    )
