"""Jobs that draft, validate and run the user-defined loads in ``load_forms``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spanhouse.functions.literals import create_local_df
from spanhouse.jobs.staffing import SOURCES, open_warehouse, read
from spanhouse.plans.forms import OUTCOME_SCHEMA, draft_form, run_forms, validate_forms
from spanhouse.sources.parquet import ParquetStore


def draft_load_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft one load form per source with profiled column sizes, as a starting point for users."""
    draft_dfs = (
        draft_form(read(spark, data_dir, table), table, form_no)
        for form_no, table in enumerate(SOURCES, start=1)
    )
    return reduce(DataFrame.union, draft_dfs)


def validate_load_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first validation error for each form, using only the source catalog."""
    forms_df = read(spark, data_dir, "load_forms")
    catalog_df = read(spark, data_dir, "source_columns")
    return validate_forms(forms_df, catalog_df).select("form_no", "problem")


def load_warehouse_from_forms(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all load forms in order and report each outcome: created, merged or refused."""
    sources = ParquetStore(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    forms_df = sources.read("load_forms")
    catalog_df = sources.read("source_columns")
    outcomes = run_forms(sources, warehouse, forms_df, catalog_df)
    return create_local_df(spark, outcomes, OUTCOME_SCHEMA).drop("reason")
