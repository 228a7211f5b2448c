"""Run functions over size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from spanhouse.session import new_scratch_path
from spanhouse.sources.files import Location

Batches = Iterable[pa.RecordBatch]

# One output batch of a task function: a list, NumPy array or Arrow array per result column.
Columns = Sequence[Any]

MEGABYTE = 1 << 20

# Estimated per-row overhead added to the text size, so batches of empty texts stay bounded too.
ROW_BYTES = 128

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    target = Location(spark, f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip")
    target.write(buffer.getvalue())
    context.addPyFile((target.parent / target.name).path)
    _contexts_with_package.add(context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as one batch. The caller must ensure groups fit in memory."""
    ship_package(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def apply(group):
        results = func(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches(
            _to_record_batches(results, arrow_schema), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(apply, schema)


def rebatch_by_bytes(
    batches: Batches, max_bytes: int = 4 * MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``max_bytes`` of ``text``. Larger rows are not split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        start, offset = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, offset + max_bytes - buffered_bytes))
                + 1,
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes += end_offsets[stop - 1] - offset
            start, offset = stop, end_offsets[stop - 1]
            if buffered_bytes >= max_bytes:
                yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose weight, excluding the last element, is at most ``limit``."""
    prefix_sums = np.cumsum(weights) - weights
    starts = np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 512):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 512).columns)
            )


def rows_to_columns(rows: Iterable[tuple], batch_rows: int = 1024) -> Iterator[Columns]:
    """Transpose row tuples into columnar batches of at most ``batch_rows`` rows."""
    row_iter = iter(rows)
    while batch := list(islice(row_iter, batch_rows)):
        yield list(zip(*batch))


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batches(
    results: Iterable[Columns], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        arrays = [
            (
                values.cast(dtype)
                if isinstance(values, pa.Array)
                else pa.array(values, dtype)
            )
            for values, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        yield pa.record_batch(arrays, schema=arrow_schema)
    # The worker is reused, and memory held by Arrow's pool is unavailable to Python and NumPy.
    pa.default_memory_pool().release_unused()
