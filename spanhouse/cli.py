"""Load, browse and export warehouse tables from the command line.

A store is a folder of Parquet tables, a database in Spark's catalog written as catalog:NAME, a
JDBC URL, or a JSON file with the keys "url" and, optionally, "schema", "properties" and
"connections". The file keeps passwords off the command line.
"""

from __future__ import annotations

import argparse
import inspect
import json
import re
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spanhouse.errors import InvalidSpec, SpanhouseError
from spanhouse.jobs.listing import discover_jobs, summary
from spanhouse.operators.browse import PAGE_SIZE, SortKey, browse
from spanhouse.operators.profiling import profile_columns
from spanhouse.plans.extract import extract_table
from spanhouse.plans.forms import (
    FORM_SCHEMA,
    parse_column_type,
    draft_form,
    run_forms,
    validate_forms,
)
from spanhouse.plans.loader import load_table, plan_load
from spanhouse.plans.quarantine import load_with_quarantine
from spanhouse.session import build_session
from spanhouse.sources.catalog import describe_tables
from spanhouse.sources.csv import export_table
from spanhouse.sources.jdbc import JdbcStore
from spanhouse.sources.metastore import MetastoreStore
from spanhouse.sources.parquet import ParquetStore
from spanhouse.sources.store import Store
from spanhouse.spec import ColumnSpec, LoadSpec, Role
from spanhouse.streaming.arrivals import Schedule, read_parquet_stream
from spanhouse.streaming.inserts import stream_fact
from spanhouse.streaming.upserts import stream_dimension

_COLUMN_SPEC_PATTERN = re.compile(
    r"(?P<source>[^:]+)(?::(?P<name>[^:]*)"
    r"(?::(?P<type>NUMBER\(\d+(,\d+)?\)|(N?VARCHAR2|CHAR)\(\d+\)))?)?",
    re.IGNORECASE,
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status, which is 1 if anything was refused."""
    options = _build_parser().parse_args(arguments)
    try:
        return options.command(spark or build_session(), options) or 0
    except SpanhouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def open_store(spark: SparkSession, address: str) -> Store:
    """The store that a command-line argument names."""
    if address.startswith("catalog:"):
        return MetastoreStore(spark, address.removeprefix("catalog:"))
    if address.startswith("jdbc:"):
        return JdbcStore(spark, address)
    if address.endswith(".json"):
        return JdbcStore(spark, **json.loads(Path(address).read_text(encoding="utf-8")))
    return ParquetStore(spark, address)


def parse_column(text: str) -> ColumnSpec:
    """Read ``SOURCE[:NAME[:TYPE]]``, as in ``salary:pay:NUMBER(9)`` or ``note::VARCHAR2(200)``."""
    parts = _COLUMN_SPEC_PATTERN.fullmatch(text)
    if parts is None:
        raise InvalidSpec(
            f"{text!r} is not SOURCE[:NAME[:TYPE]] with a type such as NUMBER(9,2)"
        )
    if parts["type"] is None:
        return ColumnSpec(parts["source"], parts["name"] or None)
    type_name, size = parts["type"].upper().removesuffix(")").split("(")
    return ColumnSpec(
        parts["source"], parts["name"] or None, parse_column_type(type_name, size)
    )


def _tables(spark: SparkSession, options: Namespace) -> None:
    """list the tables of a store"""
    for table in open_store(spark, options.store).tables():
        print(table)


def _describe(spark: SparkSession, options: Namespace) -> None:
    """list a table's columns, with the sizes that their values need"""
    rows = open_store(spark, options.store).read(options.table)
    profile_columns(rows).show(len(rows.columns), truncate=False)


def _browse(spark: SparkSession, options: Namespace) -> None:
    """search and sort a table, and show one page of it"""
    keys = [
        SortKey(key.removesuffix(":desc"), key.endswith(":desc"))
        for key in options.sort
    ]
    rows = open_store(spark, options.store).read(options.table)
    page = browse(
        rows, options.search, keys, options.page, options.size, options.phrases
    )
    page.show(options.size, truncate=False)


def _load(spark: SparkSession, options: Namespace) -> None:
    """create or reload one fact or valid-time dimension"""
    spec = replace(_build_load_spec(options), sorted_keys=options.sorted_keys)
    sources = open_store(spark, options.source)
    warehouse = open_store(spark, options.warehouse)

    def snapshot() -> DataFrame:
        return sources.snapshot(
            options.table, [column.source for column in spec.columns]
        )

    if options.dry_run:
        planned = plan_load(snapshot(), warehouse, spec).rows
        print(f"{spec.table} would gain {len(planned.additions.numbers)} rows")
        return
    if options.quarantine:
        result = load_with_quarantine(snapshot(), warehouse, spec)
    else:
        result = load_table(sources, options.table, warehouse, spec)
    print(f"{spec.table} {result.outcome}: {result.rows_added} rows added")


def _follow(spark: SparkSession, options: Namespace) -> None:
    """keep a fact or dimension current from the Parquet files that arrive in a folder"""
    stream = read_parquet_stream(spark, options.inbox, options.schema)
    spec = _build_load_spec(options)
    schedule = Schedule(options.checkpoint, options.every)
    warehouse = open_store(spark, options.warehouse)
    if not (options.fact or isinstance(warehouse, ParquetStore)):
        raise SpanhouseError(
            "periods can only be widened in place in a folder of Parquet tables"
        )
    start = stream_fact if options.fact else stream_dimension
    start(stream, warehouse, spec, schedule).awaitTermination()


def _draft(spark: SparkSession, options: Namespace) -> None:
    """print a load form for a table, filled in with the sizes that its values need"""
    rows = open_store(spark, options.store).read(options.table)
    print(json.dumps([draft_form(rows, options.table).first().asDict()], indent=2))


def _forms(spark: SparkSession, options: Namespace) -> int:
    """run a JSON or Parquet file of load forms, in order"""
    sources = open_store(spark, options.source)
    warehouse = open_store(spark, options.warehouse)
    outcomes = run_forms(sources, warehouse, _read_forms(spark, options.forms))
    for each in outcomes:
        detail = each.reason or f"{each.rows_added} rows added"
        print(f"form {each.form_no} {each.outcome}: {detail}")
    return int(any(each.reason for each in outcomes))


def _check(spark: SparkSession, options: Namespace) -> int:
    """check a file of load forms against a store's schemas, without reading its rows"""
    catalog = describe_tables(open_store(spark, options.source))
    checked = validate_forms(_read_forms(spark, options.forms), catalog)
    status = 0
    for form in checked.dropna(subset="problem").orderBy("form_no").toLocalIterator():
        print(f"form {form.form_no}: {form.problem}")
        status = 1
    return status


def _extract(spark: SparkSession, options: Namespace) -> None:
    """copy a database table into a folder of Parquet tables"""
    folder = ParquetStore(spark, options.folder)
    extract = extract_table(open_store(spark, options.store), options.table, folder)
    print(f"{options.table} extracted: {extract.count()} rows")


def _export(spark: SparkSession, options: Namespace) -> None:
    """write a table as CSV"""
    store = open_store(spark, options.store)
    print(export_table(store, options.table, options.folder, options.single_file))


def _jobs(_spark: SparkSession, _options: Namespace) -> None:
    """list the jobs of the staffing warehouse"""
    for name, job in discover_jobs().items():
        print(f"{name}: {summary(job)}")


def _run(spark: SparkSession, options: Namespace) -> None:
    """run a job of the staffing warehouse"""
    job = discover_jobs().get(options.job)
    if job is None:
        raise SpanhouseError(f"no job {options.job!r}; the jobs command lists them")
    extra = {}
    if options.warehouse:
        extra["warehouse_dir"] = options.warehouse
    if options.database:
        extra["database"] = open_store(spark, options.database)
    for name in extra.keys() - inspect.signature(job).parameters.keys():
        target = name.removesuffix("_dir")
        raise SpanhouseError(
            f"{options.job} does not write to a {target} of your choice"
        )
    result = job(spark, options.data_dir, **extra)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_load_spec(options: Namespace) -> LoadSpec:
    role = Role.FACT if options.fact else Role.DIMENSION
    return LoadSpec(options.target, role, tuple(map(parse_column, options.columns)))


def _read_forms(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(FORM_SCHEMA)
    if path.endswith(".json"):
        return reader.json(path, multiLine=True, mode="FAILFAST")
    return reader.parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spanhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[..., int | None], *positional: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.set_defaults(command=run)
        for name in positional:
            added.add_argument(name)
        return added

    command(_tables, "store")
    command(_describe, "store", "table")

    browsing = command(_browse, "store", "table")
    browsing.add_argument("--search", default="", help="words that each row must hold")
    browsing.add_argument(
        "--phrases", action="store_true", help="keep quoted words together"
    )
    browsing.add_argument("--sort", nargs="+", default=[], metavar="COLUMN[:desc]")
    browsing.add_argument("--page", type=int, default=1)
    browsing.add_argument("--size", type=int, default=PAGE_SIZE)

    loading = command(_load, "source", "table", "warehouse", "target")
    following = command(_follow, "inbox", "warehouse", "target")
    for each in (loading, following):
        each.add_argument("columns", nargs="+", metavar="SOURCE[:NAME[:TYPE]]")
        each.add_argument(
            "--fact", action="store_true", help="load a fact, not a dimension"
        )
    loading.add_argument(
        "--sorted-keys", action="store_true", help="give keys in value order"
    )
    manner = loading.add_mutually_exclusive_group()
    manner.add_argument(
        "--quarantine", action="store_true", help="set misfit rows aside"
    )
    manner.add_argument(
        "--dry-run", action="store_true", help="check and count, but do not write"
    )
    following.add_argument(
        "--schema", required=True, help="the files' columns, as 'id int, ...'"
    )
    following.add_argument(
        "--checkpoint", required=True, help="where progress is recorded"
    )
    following.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )

    command(_draft, "store", "table")
    command(_check, "source", "forms")
    command(_forms, "source", "warehouse", "forms")
    command(_extract, "store", "table", "folder")
    command(_export, "store", "table", "folder").add_argument(
        "--single-file", action="store_true"
    )
    command(_jobs)

    running = command(_run, "job", "data_dir")
    running.add_argument(
        "--warehouse", help="the folder in which the job keeps its tables"
    )
    running.add_argument("--database", help="the store that a database job writes to")
    running.add_argument(
        "--output", help="a new folder for the result; otherwise it is previewed"
    )
    return parser
