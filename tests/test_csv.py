"""Tests that CSV exports match Python's ``csv.writer`` byte for byte and round-trip."""

import csv
import io
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from spanhouse import StoreError, export_table
from spanhouse.sources.csv import export_csv, export_csv_file, read_csv, read_records
from spanhouse.sources.files import Location
from tests.helpers import bag, second, setting, table, values

SCHEMA = "text string, n decimal(12,10), seen timestamp_ntz, last string"

# Synthetic data: every string of up to three CSV special characters.
SPECIAL_CHARS = ["", '"', ",", "\r", "\n", "\\", " ", "#"]
SPECIAL_CHAR_COMBINATIONS = sorted(
    {"".join(chars) for chars in product(SPECIAL_CHARS, repeat=3)} - {""}
)
TEXTS = [None, "NULL", "\t😀ไทย", "\0", *SPECIAL_CHAR_COMBINATIONS]
ROWS = [(text, Decimal("1.0000000001"), second(0), text) for text in TEXTS] + [
    (None,) * 4
]


def to_reference_csv(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def parts(directory):
    return [
        path.read_bytes().decode() for path in sorted(Path(directory).glob("*.csv"))
    ]


def test_part_files_include_header_and_round_trip(spark, tmp_path):
    df = table(spark, SCHEMA, ROWS)
    export_csv(df, str(tmp_path / "out"))
    header = to_reference_csv([df.columns])
    part_contents = parts(tmp_path / "out")
    assert len(part_contents) > 1 and all(
        text.startswith(header) for text in part_contents
    )
    assert "".join(
        text.removeprefix(header) for text in part_contents
    ) == to_reference_csv(ROWS)
    assert bag(read_csv(spark, str(tmp_path / "out"), df.schema)) == bag(ROWS)
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_single_column_null_and_binary_values_round_trip(spark, tmp_path):
    df = table(spark, "raw binary", [(None,), (b"\xff\r\n",)])
    export_csv(df, str(tmp_path / "out"))
    assert bag(read_csv(spark, str(tmp_path / "out"), df.schema)) == bag(df)


def test_empty_table_exports_header_only(spark, warehouse, tmp_path):
    warehouse.append("none", table(spark, "a int, b string", []))
    assert parts(export_table(warehouse, "none", str(tmp_path))) == ["A,B\r\n"]
    export_table(warehouse, "none", str(tmp_path), single_file=True)
    assert (tmp_path / "NONE.csv").read_bytes() == b"A,B\r\n"


def test_reads_records_across_file_splits(spark, tmp_path, tiny_slices):
    df = table(spark, SCHEMA, ROWS)
    path = tmp_path / "one.csv"
    export_csv_file(df, str(path))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        records = values(
            read_records(spark, str(path)).orderBy("line_no"), "csv_record"
        )
    assert "".join(f"{record}\r\n" for record in records) == path.read_bytes().decode()
    assert records[0] == "text,n,seen,last"
    assert sorted(records[1:]) == sorted(to_reference_csv([row])[:-2] for row in ROWS)


@pytest.mark.parametrize("joins_files_itself", [False, True])
def test_single_file_export_concatenates_parts(
    spark, tmp_path, monkeypatch, joins_files_itself
):
    if joins_files_itself:
        # Without its checksum layer, Hadoop's local file system supports concat, like HDFS.
        monkeypatch.setattr(
            Location, "_system", Location(spark, str(tmp_path))._system.getRaw()
        )
    df = table(spark, SCHEMA, ROWS)
    export_csv_file(df, str(tmp_path / "one.csv"))
    assert parts(tmp_path) == [to_reference_csv([df.columns, *ROWS])]


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "taken").write_text("kept")
    for export in (export_csv, export_csv_file):
        with pytest.raises(StoreError, match="exists already"):
            export(spark.range(1), str(tmp_path / "taken"))
    assert (tmp_path / "taken").read_text() == "kept"
