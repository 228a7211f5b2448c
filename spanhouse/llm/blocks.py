"""Shuffle large numbers of small records in blocks, so that Spark handles one row per block.

A model's records are a few integers each. Shuffling them as individual rows would cost far more
than processing them, so a task packs all its records for a shard into one compressed value.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.llm.arrays import find_run_starts
from spanhouse.llm.tasks import MEGABYTE, Batches, Columns, map_batches
from spanhouse.session import WorkingTables

# Equal-length arrays of 64-bit integers, keyed by column name.
Records = Mapping[str, np.ndarray]

# A row holds either a block of records or partial sums for Spark to aggregate across shards.
BLOCK_SCHEMA = "shard int, block binary, sums array<double>, kind string"

_TARGET_SHARD_COLUMN = "_shard"

# A small batch fits in the CPU cache; a large batch fits comfortably in task memory.
SMALL_BATCH_RECORDS = 100_000
LARGE_BATCH_RECORDS = 1_000_000

# Non-negative values below this are packed into three bytes. It is the sentinel for all others.
_WIDE_VALUE_THRESHOLD = (1 << 24) - 1

# 2**64 divided by the golden ratio, for Fibonacci hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# Blocks are large and already compressed, so write small, uncompressed, plain-encoded row groups.
_TABLE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.block.size": 8 * MEGABYTE,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class Shards:
    """A partitioning of records into ``count`` shards, each small enough for one task.

    A task never splits its records into more than ``fan_out`` blocks; otherwise blocks would shrink
    to single records as the shard count grows. With more shards than that, records are shuffled in
    several rounds, each targeting a narrower range of shards.
    """

    count: int
    fan_out: int = 256

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each key."""
        return (
            (keys.view(np.uint64) * _GOLDEN_RATIO_64 >> 32) * self.count >> 32
        ).view(np.int64)

    def send(self, kind: str, targets: np.ndarray, **records: np.ndarray) -> Columns:
        """Pack records into block rows for the first shuffle round. ``deliver`` runs the rest."""
        return _cut(kind, targets, records, self._widths[0])

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Reshuffle sent blocks of one kind until each holds records for a single shard."""
        for width, next_width in pairwise(self._widths):
            partition_id = F.col("shard") + F.pmod(F.hash("block"), F.lit(width))
            partitioned = blocks.select("shard", "block").repartitionById(
                self.count, partition_id
            )
            blocks = map_batches(
                partitioned, partial(_relay_blocks, width=next_width), BLOCK_SCHEMA
            )
        return blocks

    def run(
        self,
        function: Callable[[ShuffleReader], Iterable[Columns]],
        schema: str,
        shards_per_task: float = 1,
        **inputs: DataFrame,
    ) -> DataFrame:
        """Call ``function`` per shard, or per sub-partition if the inputs have a ``lane`` column.

        Increase ``shards_per_task`` to process several lightweight shards sequentially in one task.
        Use a fraction when shards have many lanes.
        """
        tagged_inputs = (
            blocks.select(
                "shard",
                (F.col("lane") if "lane" in blocks.columns else F.lit(0)).alias("lane"),
                F.lit(index).alias("input"),
                "block",
            )
            for index, blocks in enumerate(inputs.values())
        )
        partition_id = F.when(F.col("lane") == 0, F.col("shard")).otherwise(
            F.hash("shard", "lane")
        )
        rows = reduce(DataFrame.union, tagged_inputs)
        rows = rows.repartitionById(
            math.ceil(self.count / shards_per_task), partition_id
        )
        names = list(inputs)

        def process_shards(batches: Batches) -> Iterator[Columns]:
            for (shard, _), shard_rows in groupby(
                _iter_block_rows(batches), itemgetter(0, 1)
            ):
                yield from function(
                    ShuffleReader(shard, names, (row[2:] for row in shard_rows))
                )

        return map_batches(
            rows.sortWithinPartitions("shard", "lane", "input"), process_shards, schema
        )

    @property
    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


class ShuffleWriter:
    """Buffers small batches of records and emits full blocks partitioned by ``key``."""

    def __init__(self, shards: Shards, kind: str, key: str):
        self._shards = shards
        self._kind = kind
        self._key = key
        self._waiting: list[Records] = []

    def add(self, **records: np.ndarray) -> Iterator[Columns]:
        """Buffer records, bit-casting floats to int64, and yield block rows once full."""
        self._waiting.append(
            {name: values.view(np.int64) for name, values in records.items()}
        )
        if sum(len(batch[self._key]) for batch in self._waiting) >= LARGE_BATCH_RECORDS:
            yield from self.flush()

    def flush(self) -> Iterator[Columns]:
        records, self._waiting = _joined(self._waiting), []
        yield self._shards.send(
            self._kind, self._shards.of(records[self._key]), **records
        )


class ShuffleReader:
    """Reads a shard's shuffled blocks. Inputs must be read in the order of ``names``."""

    def __init__(
        self, shard: int, names: Sequence[str], rows: Iterator[tuple[int, pa.Buffer]]
    ):
        self.shard = shard
        self._names, self._rows = names, rows
        self._next = next(rows, None)

    def read(self, name: str) -> Records:
        """Return all records of an input. A column missing from every block reads as empty."""
        return _joined(self._blocks(name))

    def stream(
        self, name: str, batch_size: int = SMALL_BATCH_RECORDS
    ) -> Iterator[Records]:
        """Yield the records of an input in batches of about ``batch_size``."""
        return _iter_record_batches(self._blocks(name), batch_size)

    def _blocks(self, name: str) -> Iterator[Records]:
        while self._next and self._names[self._next[0]] == name:
            yield _deserialize_block(self._next[1])
            self._next = next(self._rows, None)


class BlockTable:
    """A Parquet table of block rows, partitioned by kind so each kind can be read separately."""

    def __init__(self, rows: DataFrame, tables: WorkingTables):
        self._tables = tables
        self._name = uuid.uuid4().hex
        path = (tables.folder / self._name).path
        rows.write.options(**_TABLE_OPTIONS).partitionBy("kind").parquet(path)
        self._rows = rows.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path)

    def discard(self, kind: str) -> None:
        """Delete a partition that is no longer needed to free its storage."""
        self._tables.discard(f"{self._name}/kind={kind}")

    def __getitem__(self, kind: str) -> DataFrame:
        return self._rows.filter(F.col("kind") == kind)

    def totals(self, count: int) -> list[float]:
        """Aggregate the first ``count`` partial sums across all shards."""
        totals = self["sums"].agg(
            *(F.sum(F.col("sums")[index]) for index in range(count))
        )
        return [total or 0.0 for total in totals.first()]


def keep(kind: str, shard: int, **records: np.ndarray) -> Columns:
    """Build a block row for records that stay in their current shard."""
    return [shard], [_serialize_block(records)], [None], [kind]


def sums(shard: int, *values: float) -> Columns:
    """Build a row with a shard's partial sums."""
    return [shard], [None], [list(map(float, values))], ["sums"]


def _cut(kind: str, targets: np.ndarray, records: Records, width: int) -> Columns:
    if width > 1:
        records, targets = {**records, _TARGET_SHARD_COLUMN: targets}, targets // width
    sort_keys = targets.astype(np.min_scalar_type(targets.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts = find_run_starts(sort_keys[order])
    blocks = [
        _serialize_block(
            {name: values.take(order[start:stop]) for name, values in records.items()}
        )
        for start, stop in pairwise([*starts, len(order)])
    ]
    return (
        targets[order[starts]] * width,
        blocks,
        pa.nulls(len(blocks)),
        [kind] * len(blocks),
    )


def _relay_blocks(batches: Batches, width: int) -> Iterator[Columns]:
    blocks = (_deserialize_block(block) for _, block in _iter_block_rows(batches))
    for records in _iter_record_batches(blocks, LARGE_BATCH_RECORDS):
        yield _cut("relayed", records.pop(_TARGET_SHARD_COLUMN), records, width)


def _iter_block_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows with the last column, the block, as a zero-copy buffer."""
    for batch in batches:
        *keys, blocks = batch.columns
        yield from zip(
            *(key.to_pylist() for key in keys), (block.as_buffer() for block in blocks)
        )


def _serialize_block(records: Records) -> bytes:
    return pickle.dumps(
        {name: _compress_column(values) for name, values in records.items()}
    )


def _deserialize_block(block: pa.Buffer) -> Records:
    return {
        name: _decompress_column(*parts) for name, parts in pickle.loads(block).items()
    }


def _compress_column(values: np.ndarray) -> tuple:
    """Compress a column, using run-length encoding if it has few runs.

    Otherwise, store wide values uncompressed and compress the rest as three byte planes.
    """
    if 3 * (np.count_nonzero(values[1:] != values[:-1]) + 1) <= len(values):
        starts = find_run_starts(values)
        return _compress_column(values[starts]), _compress_column(
            np.diff(starts, append=len(values))
        )
    narrow = np.minimum(values.view(np.uint64), _WIDE_VALUE_THRESHOLD).astype("<u4")
    planes = (narrow.view(np.uint8)[byte::4].copy() for byte in range(3))
    return values[narrow == _WIDE_VALUE_THRESHOLD].tobytes(), *(
        zstandard.compress(plane, 1) for plane in planes
    )


def _decompress_column(*parts: tuple | bytes) -> np.ndarray:
    if len(parts) == 2:
        return np.repeat(*(_decompress_column(*part) for part in parts))
    low, middle, high = (
        np.frombuffer(zstandard.decompress(part), np.uint8) for part in parts[1:]
    )
    narrow = high.astype(np.int32) << 16 | middle.astype(np.int32) << 8 | low
    values = narrow.astype(np.int64)
    values[np.flatnonzero(narrow == _WIDE_VALUE_THRESHOLD)] = np.frombuffer(
        parts[0], np.int64
    )
    return values


def _iter_record_batches(
    blocks: Iterable[Records], batch_size: int
) -> Iterator[dict[str, np.ndarray]]:
    buffer, count = [], 0
    for records in blocks:
        buffer.append(records)
        count += max(map(len, records.values()))
        if count >= batch_size:
            yield _joined(buffer)
            buffer, count = [], 0
    if buffer:
        yield _joined(buffer)


def _joined(blocks: Iterable[Records]) -> dict[str, np.ndarray]:
    chunks = defaultdict(list)
    for records in blocks:
        for name, values in records.items():
            chunks[name].append(values)
    columns = {name: np.concatenate(arrays) for name, arrays in chunks.items()}
    return defaultdict(partial(np.empty, 0, np.int64), columns)
