"""Validate and run load forms, which are load requests stored as table rows.

A form specifies a ``source_table`` and a ``target_table``. A ``fact_box`` of ``Fact`` requests a
fact table; any other value requests a dimension. Four parallel arrays hold the selected columns
and their target names, types and sizes. Forms are validated against a catalog of source columns,
which has the columns ``table_name``, ``column_name`` and ``data_type``.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spanhouse.errors import LoadRefused, TableNotFound
from spanhouse.operators.profiling import profile_columns
from spanhouse.plans.loader import load_table
from spanhouse.session import run_concurrently
from spanhouse.sources.catalog import DATE, NUMBER, TEXT, describe_tables
from spanhouse.sources.store import Store
from spanhouse.spec import (
    END,
    KEY,
    MAX_PRECISION,
    MAX_TEXT_BYTES,
    NAME_PATTERN,
    START,
    TEXT_TYPES,
    ColumnSpec,
    ColumnType,
    LoadSpec,
    Number,
    Role,
    SourceType,
)

log = logging.getLogger(__name__)

FORM_SCHEMA = (
    "form_no bigint, source_table string, target_table string, fact_box string,"
    " picked_columns array<string>, new_names array<string>,"
    " new_types array<string>, new_sizes array<string>"
)
OUTCOME_SCHEMA = "form_no bigint, outcome string, rows_added bigint, reason string"
FACT_BOX = "Fact"

_LIST_COLUMNS = ("picked_columns", "new_names", "new_types", "new_sizes")


class FormOutcome(NamedTuple):
    """The result of running a form: ``created``, ``merged``, or ``refused`` with a ``reason``."""

    form_no: int
    outcome: str
    rows_added: int = 0
    reason: str | None = None


def draft_form(df: DataFrame, table: str, form_no: int = 1) -> DataFrame:
    """Generate a draft form that loads all columns as a fact, each sized to fit its values."""
    scales = F.lit([getattr(field.dataType, "scale", 0) for field in df.schema])
    type_name = F.col("type_name")
    scale = scales[F.col("column_no") - 1]
    precision = F.greatest(F.zeroifnull("whole_digits") + scale, F.lit(1))
    size = (
        F.when(type_name == NUMBER, F.concat_ws(",", precision, F.nullifzero(scale)))
        .when(
            type_name.isin(*TEXT_TYPES),
            F.coalesce("max_bytes", F.lit(1)).cast("string"),
        )
        .otherwise("0")
    )
    entry = F.struct(
        "column_no", "column_name", type_name.alias("type"), size.alias("size")
    )
    entries = profile_columns(df).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    header_cols = (F.lit(value) for value in (table, f"{table}_fact", FACT_BOX))
    list_cols = (
        f"entries.{name}" for name in ("column_name", "column_name", "type", "size")
    )
    form = entries.select(F.lit(form_no).cast("long"), *header_cols, *list_cols)
    return form.toDF(
        "form_no", "source_table", "target_table", "fact_box", *_LIST_COLUMNS
    )


def validate_forms(forms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each form's first validation error, or null, as ``problem``. Reads no source tables."""
    typed = forms.join(_lookup_source_types(forms, catalog), "form_no", "left")
    problem = F.coalesce(
        *(F.when(failed, name) for name, failed in _validation_checks().items())
    )
    return typed.select(*forms.columns, problem.alias("problem"))


def run_forms(
    sources: Store, warehouse: Store, forms: DataFrame, catalog: DataFrame | None = None
) -> list[FormOutcome]:
    """Run every form in ``form_no`` order. The catalog defaults to the source table schemas.

    A rejected form writes nothing and does not block later forms. Loads are idempotent, so an
    interrupted run can be completed by rerunning the forms. Independent forms run concurrently,
    with the same result as running them sequentially.
    """
    validated = validate_forms(
        forms, describe_tables(sources) if catalog is None else catalog
    )

    def run_in_order(queue: list[Row]) -> list[FormOutcome]:
        sorted_forms = sorted(queue, key=lambda form: form.form_no)
        return [_run_form(sources, warehouse, form) for form in sorted_forms]

    # Collect the forms to the driver: they are load instructions, and each launches Spark jobs.
    tasks = [
        partial(run_in_order, queue)
        for queue in _build_independent_queues(validated.collect())
    ]
    return sorted(chain.from_iterable(run_concurrently(warehouse.spark, *tasks)))


def form_to_load_spec(form: Row) -> LoadSpec:
    """Convert a valid form to a load spec."""
    entries = zip(*(form[name] for name in _LIST_COLUMNS), strict=True)
    columns = tuple(
        ColumnSpec(source, name, parse_column_type(type_name, size))
        for source, name, type_name, size in entries
    )
    role = Role.FACT if form.fact_box == FACT_BOX else Role.DIMENSION
    return LoadSpec(form.target_table, role, columns)


def parse_column_type(type_name: str, size: str) -> ColumnType:
    """Parse a form's type name and size, such as ``NUMBER`` and ``12,2``, into a column type."""
    if type_name == NUMBER:
        return Number(*map(int, size.split(",")))
    if type_name in TEXT_TYPES and size.isdecimal():
        return TEXT_TYPES[type_name](int(size))
    return SourceType(int(size) if type_name != DATE and size.isdecimal() else None)


def _build_independent_queues(forms: list[Row]) -> list[list[Row]]:
    """Build one queue per target, with a shared queue for targets with cross-table dependencies.

    Facts share the date dimension, and a form may read a table that another form writes.
    """
    targets = {_target_table_name(form) for form in forms if form.problem is None}
    dependent_tables = set()
    for form in forms:
        if form.problem is None and (
            form.fact_box == FACT_BOX or _source_table_name(form) in targets
        ):
            dependent_tables |= {_source_table_name(form), _target_table_name(form)}
    queues = defaultdict(list)
    for form in forms:
        is_independent = (
            form.problem is None and _target_table_name(form) not in dependent_tables
        )
        queues[_target_table_name(form) if is_independent else None].append(form)
    return list(queues.values())


def _source_table_name(form: Row) -> str:
    return form.source_table.lower()


def _target_table_name(form: Row) -> str:
    return form.target_table.lower()


def _run_form(sources: Store, warehouse: Store, form: Row) -> FormOutcome:
    reason = form.problem
    if reason is None:
        try:
            result = load_table(
                sources, form.source_table, warehouse, form_to_load_spec(form)
            )
        except (LoadRefused, TableNotFound) as error:
            reason = str(error)
        else:
            return FormOutcome(form.form_no, result.outcome, result.rows_added)
    log.info("refused form %d: %s", form.form_no, reason)
    return FormOutcome(form.form_no, "refused", reason=reason)


def _lookup_source_types(forms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog types of each form's selected columns in order, with null if unknown."""
    catalog_types = catalog.groupBy(
        F.upper("table_name").alias("_table"), F.upper("column_name").alias("_column")
    ).agg(F.min("data_type").alias("_type"))
    selected = forms.select(
        "form_no",
        F.upper("source_table").alias("_table"),
        F.posexplode(F.transform("picked_columns", lambda n: F.upper(n))).alias(
            "_at", "_column"
        ),
    )
    ordered_types = F.sort_array(F.collect_list(F.struct("_at", "_type")))["_type"]
    typed = selected.join(catalog_types, ["_table", "_column"], "left")
    return typed.groupBy("form_no").agg(ordered_types.alias("source_types"))


def _validation_checks() -> dict[str, Column]:
    """Map each validation error to the condition that detects it, most basic first."""
    is_fact = F.col("fact_box").eqNullSafe(FACT_BOX)
    entries = F.arrays_zip("source_types", "new_names", "new_types", "new_sizes").cast(
        "array<struct<source_type: string, name: string, type: string, size: string>>"
    )
    lengths = F.array(*map(F.size, _LIST_COLUMNS))
    attributes = F.filter(entries, lambda entry: entry["type"] != DATE)["name"]
    names = F.when(is_fact, F.concat("new_names", F.lit([KEY]))).otherwise(
        F.concat(attributes, F.lit([KEY, START, END]))
    )
    distinct_names = F.array_distinct(F.transform(names, lambda name: F.lower(name)))
    all_entries = F.concat(*_LIST_COLUMNS)
    is_valid_dimension = (F.size(attributes) > 0) & (
        F.size(attributes) == F.size("new_types") - 1
    )
    return {
        "uneven_lists": all_entries.isNull()
        | (F.array_min(lengths) != F.array_max(lengths))
        | (F.array_min(lengths) == 0)
        | F.exists(all_entries, lambda entry: entry.isNull()),
        "unknown_source": F.exists(
            "source_types", lambda data_type: data_type.isNull()
        ),
        "bad_name": F.exists(
            F.array_append("new_names", F.col("target_table")), _is_invalid_name
        ),
        "bad_type": F.exists(entries, _is_invalid_type),
        "bad_size": F.exists(entries, _is_invalid_size),
        "bad_dimension": ~is_fact & ~is_valid_dimension,
        "repeated_name": F.size(distinct_names) < F.size(names),
    }


def _is_invalid_name(name: Column) -> Column:
    return name.isNull() | ~name.rlike(rf"\A{NAME_PATTERN}\z")


def _is_invalid_type(entry: Column) -> Column:
    old_type = entry["source_type"]
    new_type = entry["type"]
    return ~new_type.isin(NUMBER, TEXT, old_type) | (
        (old_type == DATE) & (new_type == NUMBER)
    )


def _is_invalid_size(entry: Column) -> Column:
    size = entry["size"]
    first = F.substring_index(size, ",", 1).try_cast("int")
    last = F.substring_index(size, ",", -1).try_cast("int")
    is_precision = size.rlike(r"\A[0-9]+(,[0-9]+)?\z") & first.between(1, MAX_PRECISION)
    is_length = size.rlike(r"\A[0-9]+\z") & first.between(1, MAX_TEXT_BYTES)
    is_valid = (
        F.when(entry["type"] == NUMBER, is_precision & (last <= first))
        .when(entry["type"] == TEXT, is_length)
        .otherwise(True)
    )
    return ~F.coalesce(is_valid, F.lit(False))
