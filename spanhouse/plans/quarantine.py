"""Load valid rows and quarantine invalid ones instead of failing the whole load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spanhouse.layout import require_same_schema
from spanhouse.operators.mapping import resolve_conversions, violation_reason
from spanhouse.operators.matching import find_new_rows
from spanhouse.plans.loader import LoadResult, plan_load
from spanhouse.sources.store import Store
from spanhouse.spec import LoadSpec, validate_unique_names

REASON = "quarantine_reason"


def quarantine_table_name(spec: LoadSpec) -> str:
    """Return the name of the table that stores a load's rejected rows."""
    return f"{spec.table}_quarantine"


def load_with_quarantine(
    source_df: DataFrame, warehouse: Store, spec: LoadSpec
) -> LoadResult:
    """Load valid rows and quarantine the rest, unconverted, with a rejection reason.

    The quarantine table is insert-only like any other table, so rerunning the load adds no rows.
    """
    validate_unique_names([*source_df.columns, REASON])
    reason = violation_reason(resolve_conversions(source_df.schema, spec.columns))
    plan = plan_load(source_df.filter(reason.isNull()), warehouse, spec)

    table = quarantine_table_name(spec)
    rejected_df = source_df.withColumn(REASON, reason).dropna(subset=REASON)
    existing_df = warehouse.find(table)
    if existing_df is not None:
        require_same_schema(table, existing_df.schema, rejected_df.schema)
        rejected_df = find_new_rows(rejected_df, existing_df)
    if existing_df is None or not rejected_df.isEmpty():
        warehouse.append(table, rejected_df)
    return plan.commit()
