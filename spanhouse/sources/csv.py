"""Lossless CSV export and the corresponding readers.

Files are UTF-8 and start with a header. Records end in CRLF, null is an empty field, and a field
is quoted only if it contains a comma, a quote or a line break. Records are built with column
expressions because Spark's CSV writer would also convert line breaks inside values to CRLF.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from spanhouse.errors import StoreError
from spanhouse.functions.conversion import display_text
from spanhouse.layout import column, is_exact_number, is_time
from spanhouse.operators.keys import (
    PART,
    POSITION,
    number_by_position,
    part_extent_aggs,
    row_in_partition,
)
from spanhouse.operators.ordered import ForwardFill, RunningSum, add_running_aggregates
from spanhouse.session import materialize
from spanhouse.sources.files import Location
from spanhouse.sources.store import Store

CRLF = "\r\n"

_UNLIMITED = 2**31 - 1


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write rows in parallel to a new directory of CSV files. Empty input writes only a header."""
    target = _require_unused_path(rows.sparkSession, folder)
    with target.parent.workspace() as staging_dir:
        for part in _write_parts(
            _prepend_headers(_format_records(rows), rows.columns), staging_dir
        ):
            if part.size() == 0:
                part.write(_format_header(rows.columns).encode())
            part.move_to(staging_dir / f"{part.name.removesuffix('.txt')}.csv")
        staging_dir.move_to(target)


def export_csv_file(rows: DataFrame, path: str) -> None:
    """Write rows to a single new CSV file.

    Tasks format and write part files in parallel, which are then concatenated after the header.
    For very large tables, prefer ``export_csv``.
    """
    target = _require_unused_path(rows.sparkSession, path)
    with target.parent.workspace() as staging_dir:
        parts = _write_parts(_format_records(rows), staging_dir)
        header_file = staging_dir / "header"
        merged_file = staging_dir / "whole"
        header_file.write(_format_header(rows.columns).encode())
        merged_file.concatenate([header_file, *(part for part in parts if part.size())])
        merged_file.move_to(target)


def export_table(
    store: Store, table: str, folder: str, single_file: bool = False
) -> str:
    """Export a table into ``folder`` as the file ``TABLE.csv`` or the directory ``TABLE``.

    Column names are also uppercased, as they appear in a database catalog.
    """
    df = store.read(table)
    path = f"{folder.rstrip('/')}/{table.upper()}{'.csv' if single_file else ''}"
    export = export_csv_file if single_file else export_csv
    export(df.toDF(*map(str.upper, df.columns)), path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing if the header or any value does not match ``schema``."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.csv(
        path,
        schema=string_schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep=CRLF,
        escape='"',
        mode="FAILFAST",
    )
    return raw_df.select(*(_parse_field(field).alias(field.name) for field in schema))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw text and starting ``line_no`` of each record in a single CSV file.

    The file is read in parallel, and lines are numbered using their block offsets. A line
    continues the previous record if an odd number of quotes precedes it.
    """
    raw_df = spark.read.text(path, lineSep=CRLF).select(
        "value",
        F.col("_metadata.file_block_start").alias(PART),
        row_in_partition().alias(POSITION),
    )
    quote_parity = F.regexp_count("value", F.lit('"')).bitwiseAND(1)
    blocks_df = raw_df.groupBy(PART).agg(
        *part_extent_aggs(), F.max(quote_parity).alias("_unbalanced")
    )
    blocks_df = materialize(blocks_df)
    block_count, has_unbalanced_quotes = blocks_df.agg(
        F.count("*"), F.max("_unbalanced")
    ).first()
    lines_df = number_by_position(raw_df, "line_no", blocks_df, block_count)
    if not has_unbalanced_quotes:
        return lines_df.select("line_no", F.col("value").alias("csv_record"))
    starts_record = F.col("_unbalanced_before").bitwiseAND(1) == 0
    annotated_df = add_running_aggregates(
        lines_df.withColumn("_file", F.lit(path)),
        ["_file"],
        ["line_no"],
        {"_unbalanced_before": RunningSum(quote_parity, inclusive=False)},
        {"_first_line": ForwardFill(F.when(starts_record, F.col("line_no")))},
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    records_df = annotated_df.groupBy("_first_line").agg(
        F.array_join(sorted_lines, CRLF)
    )
    return records_df.toDF("line_no", "csv_record")


def _require_unused_path(spark: SparkSession, path: str) -> Location:
    location = Location(spark, path)
    if location.exists():
        raise StoreError(
            f"{location} exists already; an export never replaces anything"
        )
    return location


def _format_header(column_names: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=CRLF).writerow(column_names)
    return buffer.getvalue()


def _format_field(field: StructField) -> Column:
    value = column(field.name)
    data_type = field.dataType
    text = F.hex(value) if isinstance(data_type, BinaryType) else display_text(value)
    if not (is_exact_number(data_type) or is_time(data_type)):
        quote = F.lit('"')
        quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
        text = F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def _parse_field(field: StructField) -> Column:
    text = column(field.name)
    return (
        F.unhex(text)
        if isinstance(field.dataType, BinaryType)
        else text.cast(field.dataType)
    )


def _format_records(rows: DataFrame) -> DataFrame:
    record = F.concat_ws(",", *map(_format_field, rows.schema))
    if len(rows.columns) == 1:
        # Readers skip blank lines, so a record with a single empty field is written as "".
        record = F.when(record == "", '""').otherwise(record)
    return rows.select(record.alias("record"))


def _prepend_headers(records_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Prepend the header to each partition, since each is written as a separate file."""
    prefix = F.when(row_in_partition() == 0, _format_header(column_names)).otherwise("")
    # This coalesce merges no partitions, but stops Spark from evaluating a local relation as one
    # partition here and then splitting it into several on write.
    partitioned_df = records_df.coalesce(_UNLIMITED)
    return partitioned_df.select(F.concat(prefix, "record").alias("record"))


def _write_parts(records_df: DataFrame, folder: Location) -> list[Location]:
    writer = records_df.write.option("maxRecordsPerFile", 0)
    writer.text(folder.path, compression="none", lineSep=CRLF)
    return folder.glob("part-*")
