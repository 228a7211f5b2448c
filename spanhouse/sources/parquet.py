"""A table store backed by Parquet files under a root directory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spanhouse.errors import StoreError, TableNotFound
from spanhouse.layout import require_same_schema, conform_to_schema
from spanhouse.operators.keys import PART, POSITION, add_file_row_positions
from spanhouse.operators.mapping import select_columns
from spanhouse.session import run_concurrently, new_scratch_path
from spanhouse.sources.changes import REMOVED, resolve_current_rows
from spanhouse.sources.files import Location
from spanhouse.sources.store import Result, Store
from spanhouse.spec import validate_identifier

SUFFIX = ".parquet"
LOAD = "_load"

_OVERWRITE_MARKER = "_replaces_earlier_loads"
_TAG_PREFIX = "_tag_"


class ParquetStore(Store):
    """A store that maps the table ``name`` to the file or directory ``root/name.parquet``.

    Each write is staged separately and then renamed into the table as a ``_load=N`` partition.
    Writes are therefore atomic on any file system with atomic directory renames. Committed files
    are never modified or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        # Committed loads are immutable, so cache their schemas instead of rereading them.
        self._layouts: dict[tuple[str, int], StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> ParquetStore:
        """Create an empty store under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def tables(self) -> list[str]:
        return sorted(self._locations())

    def exists(self, table: str) -> bool:
        return self._locate(table) is not None

    def read(self, table: str) -> DataFrame:
        raw_df = self.read_with_loads(table)
        return (
            resolve_current_rows(raw_df, LOAD)
            if _is_change_log(raw_df)
            else raw_df.drop(LOAD)
        )

    def version(self, table: str) -> int | None:
        location = self._locate(table)
        return (
            None if location is None else max(_list_load_numbers(location), default=0)
        )

    def located(self, table: str, columns: Iterable[str]) -> DataFrame:
        raw_df = self.read_with_loads(table)
        if _is_change_log(raw_df):
            return super().located(table, columns)
        return select_columns(
            add_file_row_positions(raw_df), [*columns, PART, POSITION]
        )

    def read_with_loads(self, table: str) -> DataFrame:
        """Read the raw stored rows, including the ``_load`` partition column."""
        location = self._require(table)
        load_numbers = _list_current_loads(location)
        if not load_numbers:
            return self.spark.read.parquet(location.path)
        reader = self.spark.read.option("basePath", location.path)
        cache_key = table.lower(), load_numbers[0]
        if cache_key in self._layouts:
            reader = reader.schema(self._layouts[cache_key])
        df = reader.parquet(*(f"{location}/{LOAD}={number}" for number in load_numbers))
        self._layouts.setdefault(cache_key, df.schema)
        return df

    def loads(self, table: str) -> list[int]:
        """Return a table's current load numbers, oldest first."""
        return _list_current_loads(self._require(table))

    def append(self, table: str, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows. ``tag`` commits atomically with them, so ``has_tag`` confirms the write."""
        self._write(table, self._in_layout_of(table, rows), _tag_markers(tag))

    def append_after(
        self, prerequisite: Callable[[], Result], table: str, rows: DataFrame
    ) -> Result:
        """Stage the files while ``prerequisite`` runs, and commit them once it succeeds."""
        rows = self._in_layout_of(table, rows)
        with self._next_write(table, rows.schema) as staging_dir:
            result, _ = run_concurrently(
                self.spark, prerequisite, lambda: rows.write.parquet(staging_dir.path)
            )
        return result

    def replace(self, table: str, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``rows``, regardless of its previous schema.

        Earlier loads stay on disk, so ``rows`` may be derived from the table itself.
        """
        markers = [_OVERWRITE_MARKER] if self.exists(table) else []
        self._write(table, rows, markers + _tag_markers(tag))

    def has_tag(self, table: str, tag: str) -> bool:
        location = self._locate(table)
        return location is not None and bool(
            _list_load_numbers(location, _TAG_PREFIX + tag)
        )

    def replaced_folders(self, table: str) -> list[str]:
        """List the partition directories new readers skip, for a retention policy to delete."""
        location = self._require(table)
        superseded_loads = set(_list_load_numbers(location)) - set(self.loads(table))
        return [f"{location}/{LOAD}={number}" for number in sorted(superseded_loads)]

    def _in_layout_of(self, table: str, rows: DataFrame) -> DataFrame:
        if not self.exists(table):
            return rows
        schema = self.read_with_loads(table).drop(LOAD).schema
        require_same_schema(table, schema, rows.schema)
        return conform_to_schema(rows, schema)

    def _write(self, table: str, rows: DataFrame, markers: Sequence[str]) -> None:
        with self._next_write(table, rows.schema) as staging_dir:
            rows.write.parquet(staging_dir.path)
            for marker in markers:
                (staging_dir / marker).write()

    @contextmanager
    def _next_write(self, table: str, schema: StructType) -> Iterator[Location]:
        """Yield a staging directory and commit it as the next partition if the block succeeds."""
        validate_identifier(table)
        location = self._locate(table) or self.root / f"{table.lower()}{SUFFIX}"
        load_numbers = _list_load_numbers(location)
        if (
            not load_numbers
            and location.exists()
            and (location.glob("*") or location.is_file())
        ):
            raise StoreError(
                f"{location} was written by another tool; load into a copy of it"
            )
        next_load_number = max(load_numbers, default=0) + 1
        with self.root.workspace() as staging_dir:
            yield staging_dir
            staging_dir.move_to(location / f"{LOAD}={next_load_number}")
        self._layouts[table.lower(), next_load_number] = schema

    def _locations(self) -> dict[str, Location]:
        locations = self.root.glob(f"*{SUFFIX}")
        return {
            location.name.removesuffix(SUFFIX).lower(): location
            for location in locations
        }

    def _locate(self, table: str) -> Location | None:
        default_location = self.root / f"{table.lower()}{SUFFIX}"
        if table.isidentifier() and default_location.exists():
            return default_location
        return self._locations().get(table.lower())

    def _require(self, table: str) -> Location:
        location = self._locate(table)
        if location is None:
            raise TableNotFound(f"no table {table!r} in {self.root}")
        return location


def _is_change_log(df: DataFrame) -> bool:
    return {LOAD, REMOVED} <= set(df.columns)


def _list_load_numbers(table_dir: Location, marker: str | None = None) -> list[int]:
    """List a table's load numbers in ascending order, optionally only those with ``marker``."""
    matches = table_dir.glob(f"{LOAD}=*/{marker}" if marker else f"{LOAD}=*")
    return sorted(
        int(re.findall(rf"/{LOAD}=(\d+)", location.path)[-1]) for location in matches
    )


def _list_current_loads(table_dir: Location) -> list[int]:
    load_numbers = _list_load_numbers(table_dir)
    last_overwrite = (
        max(_list_load_numbers(table_dir, _OVERWRITE_MARKER), default=0)
        if len(load_numbers) > 1
        else 0
    )
    return [number for number in load_numbers if number >= last_overwrite]


def _tag_markers(tag: str | None) -> list[str]:
    if tag is None:
        return []
    if not re.fullmatch(r"[\w-]+", tag):
        raise ValueError(
            f"a tag holds only letters, digits, hyphens and underscores: {tag!r}"
        )
    return [_TAG_PREFIX + tag]
