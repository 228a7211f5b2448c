"""Schema migration for fact tables that cannot be reloaded from their source."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.errors import InvalidSpec, LoadRefused
from spanhouse.layout import column, find_field, time_columns
from spanhouse.operators.mapping import (
    resolve_conversions,
    apply_mapping,
    validate_values,
)
from spanhouse.operators.skew import salted_join
from spanhouse.plans.loader import load_days
from spanhouse.session import materialize
from spanhouse.sources.parquet import ParquetStore
from spanhouse.spec import (
    KEY,
    ColumnSpec,
    SourceType,
    to_column_specs,
    validate_unique_names,
    validate_identifier,
)

_MATCH = "_match"


@dataclass(frozen=True)
class Backfill:
    """Columns to add by joining the fact's ``reference`` to the unique ``key`` of ``source``."""

    source: DataFrame
    key: str
    reference: str
    columns: tuple[ColumnSpec | str, ...]


def migrate_fact(
    warehouse: ParquetStore,
    table: str,
    changes: tuple[ColumnSpec, ...] = (),
    backfill: Backfill | None = None,
    tag: str | None = None,
) -> None:
    """Rename or cast the columns in ``changes`` and append the ``backfill`` columns.

    Surrogate keys are preserved, and unmatched rows get nulls in the backfilled columns. Dates
    from new date columns are added to the date dimension. The fact table is replaced atomically
    as the last step, so a validation error or failure leaves it unchanged. The migration is
    skipped if the table already has ``tag``.
    """
    if tag is not None and warehouse.has_tag(table, tag):
        return
    fact_df = warehouse.read(table)
    changes_by_column = {
        find_field(fact_df.schema, spec.source).name: spec for spec in changes
    }
    if KEY in changes_by_column:
        raise InvalidSpec(f"{KEY} cannot be changed")
    specs, added_specs = [
        changes_by_column.get(name, ColumnSpec(name)) for name in fact_df.columns
    ], []
    if backfill is not None:
        fact_df, added_specs = _join_backfill_columns(fact_df, backfill)
    mapping = resolve_conversions(fact_df.schema, [*specs, *added_specs])
    # Pass values through when the type is unchanged, even empty strings written by another tool.
    for index, spec in enumerate(specs):
        if spec.type == SourceType():
            mapping[index] = replace(mapping[index], value=column(spec.source))
    validate_unique_names(conversion.field.name for conversion in mapping)
    for conversion in mapping:
        validate_identifier(conversion.field.name)
    validate_values(fact_df, mapping)

    migrated_df = apply_mapping(fact_df, mapping)
    added_columns_df = migrated_df.select(*(spec.name for spec in added_specs))
    if time_columns(added_columns_df.schema):
        load_days(added_columns_df, warehouse)
    warehouse.replace(table, migrated_df, tag)


def _join_backfill_columns(
    fact_df: DataFrame, backfill: Backfill
) -> tuple[DataFrame, list[ColumnSpec]]:
    """Left-join the backfill columns under temporary aliases; return the result and their specs."""
    specs_by_alias = {
        f"_added_{i}": spec for i, spec in enumerate(to_column_specs(backfill.columns))
    }
    schema = backfill.source.schema
    lookup_df = backfill.source.select(
        column(find_field(schema, backfill.key).name).alias(_MATCH),
        *(
            column(find_field(schema, spec.source).name).alias(alias)
            for alias, spec in specs_by_alias.items()
        ),
    ).dropna(subset=_MATCH)
    if not lookup_df.groupBy(_MATCH).count().filter(F.col("count") > 1).isEmpty():
        raise LoadRefused(
            f"{backfill.key} repeats in the source, which would double fact rows"
        )
    keyed_df = fact_df.withColumn(
        _MATCH, column(find_field(fact_df.schema, backfill.reference).name)
    )
    joined_df = materialize(salted_join(keyed_df, lookup_df, [_MATCH], "left"))
    return joined_df, [
        ColumnSpec(alias, spec.name, spec.type)
        for alias, spec in specs_by_alias.items()
    ]
