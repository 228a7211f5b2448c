"""Exact deduplication by Grace hashing.

Records are spilled to files in the shared folder and partitioned into buckets by a hash of their
text. A bucket that fits the memory budget is loaded into an open-addressing hash table, which
compares full texts, so hash collisions never cause false matches. Oversized buckets are spilled
and repartitioned with a new hash seed until all buckets fit.

Hash partitioning cannot split duplicates of the same text. They are therefore combined map-side
before every spill, across as many tasks as needed, and only one record per task is passed on.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spanhouse.llm.corpus import (
    filter_kept_rows,
    broadcast_if_small,
    staging,
    text_key,
    select_texts,
)
from spanhouse.llm.tasks import (
    MEGABYTE,
    ROW_BYTES,
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    map_groups,
    batches_to_rows,
)
from spanhouse.session import WorkingTables, materialize

# A record represents ``copies`` rows and carries the record id and doc id of the row to keep.
_RECORD_COLUMNS = ("record", "doc_id", "text_key", "copies", "text")
_SPILL_SCHEMA = (
    "record long, doc_id long, leader long, text_key long,"
    " copies long, digest long, size long, text binary"
)
_RESULT_SCHEMA = (
    "record long, winner long, keep_id long, group_size long, text_sha256 string"
)
_RESULT_FIELDS = ("winner", "keep_id", "group_size", "text_sha256")

# Flush the hash table at this many records, even if they are all duplicates of one text.
_MAX_TABLE_RECORDS = 200_000

# Duplicates add no text to the hash table, so a task can combine several times its memory budget
# from an oversized bucket.
_BUDGETS_PER_TASK = 8


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = 32 * MEGABYTE
) -> DataFrame:
    """Return the deduplication result for every input row.

    The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
    ``text_key``. Texts are compared byte for byte, and null equals the empty string. Each duplicate
    group keeps the row with the largest id, with null ids ranked lowest; on a tie, exactly one row
    is kept. A task holds about ``bucket_bytes`` of text, or a single longer text.
    """
    records = select_texts(docs, text_key(docs)).withColumns(
        {
            "record": F.monotonically_increasing_id(),
            "copies": F.lit(1),
            "text": F.col("text").cast("binary"),
        }
    )
    with staging(docs.sparkSession) as tables:
        results = _judge(records, 0, bucket_bytes, tables)
        is_kept = (F.col("record") == F.col("winner")).alias("kept")
        return materialize(
            results.select(
                "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_key"
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = 32 * MEGABYTE
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, bucket_bytes))


def _judge(
    records: DataFrame, level: int, budget: int, tables: WorkingTables
) -> DataFrame:
    """Spill records and resolve each one's duplicate group, recursing into oversized buckets."""
    combine = partial(_combine_local_duplicates, level=level, budget=budget)
    spill = tables.save(
        map_batches(records.select(*_RECORD_COLUMNS), combine, _SPILL_SCHEMA)
    )
    leaders = spill.filter(F.col("record") == F.col("leader"))
    total_bytes = leaders.agg(F.sum("size")).first()[0] or 0
    cores = records.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(4 * total_bytes / budget), cores)
    leaders = leaders.withColumn(
        "bucket", F.pmod(F.xxhash64("digest"), F.lit(num_buckets))
    )

    sizes = leaders.groupBy("bucket").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("held")
    )
    num_tasks = F.ceil(
        F.least(F.col("bytes") / (budget * _BUDGETS_PER_TASK), F.col("held") / 2)
    )
    oversized = sizes.filter((F.col("bytes") > budget) & (F.col("held") > 1))
    num_oversized = oversized.count()
    oversized = broadcast_if_small(
        oversized.select("bucket", num_tasks.alias("tasks")), num_oversized
    )

    within_budget = (
        leaders.join(oversized, "bucket", "left_anti") if num_oversized else leaders
    )
    results = map_groups(
        within_budget.select("bucket", *_RECORD_COLUMNS),
        ["bucket"],
        _deduplicate_bucket,
        _RESULT_SCHEMA,
    )
    if num_oversized:
        salt = F.pmod(F.xxhash64("record", F.lit(level)), "tasks")
        overflow = leaders.join(oversized, "bucket").repartition("bucket", salt)
        overflow_results = _judge(
            overflow.sortWithinPartitions("digest"), level + 1, budget, tables
        )
        results = results.union(
            tables.save(overflow_results.select("record", *_RESULT_FIELDS))
        )
    members = spill.select("record", "doc_id", "text_key", "leader")
    return members.join(results.withColumnRenamed("record", "leader"), "leader")


@dataclass(slots=True)
class DuplicateGroup:
    """The records in a hash table that share one text, as (record id, doc id) pairs."""

    text: bytes
    digest: int
    text_key: int = 0
    copies: int = 0
    members: list[tuple[int, int | None]] = field(default_factory=list)

    def best(self) -> tuple[int, int | None]:
        return max(
            self.members,
            key=lambda member: (member[1] is not None, member[1] or 0, member[0]),
        )


class TextHashTable:
    """An open-addressing hash table of texts with linear probing and a maximum load factor of 0.5."""

    def __init__(self, hash_text: Callable[[bytes], int] = xxh3_64_intdigest):
        self._hash_text = hash_text
        self._slots: list[DuplicateGroup | None] = [None] * 16
        self.groups: list[DuplicateGroup] = []
        self.records = 0
        self.bytes = 0

    def __contains__(self, text: bytes) -> bool:
        return self._slots[self._probe(text, self._hash_text(text))] is not None

    def add(
        self, record: int, doc_id: int | None, key: int, copies: int, text: bytes
    ) -> None:
        digest = self._hash_text(text)
        slot = self._probe(text, digest)
        group = self._slots[slot]
        if group is None:
            group = self._slots[slot] = DuplicateGroup(text, digest, key)
            self.groups.append(group)
            self.bytes += len(text) + ROW_BYTES
            if 2 * len(self.groups) > len(self._slots):
                self._grow()
        group.members.append((record, doc_id))
        group.copies += copies
        self.records += 1

    def _probe(self, text: bytes, digest: int) -> int:
        """Return the slot that holds ``text``, or the empty slot where it would be inserted."""
        slot = digest % len(self._slots)
        while (group := self._slots[slot]) and not (
            group.digest == digest and group.text == text
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for group in self.groups:
            self._slots[self._probe(group.text, group.digest)] = group


def _combine_local_duplicates(
    batches: Batches, level: int, budget: int
) -> Iterator[Columns]:
    """Map each record to the leader of its local duplicate group. Only leaders retain the text."""
    hash_text = partial(xxh3_64_intdigest, seed=level + 1)
    table = TextHashTable(hash_text)
    for *record, text in batches_to_rows(batches):
        if table.records >= _MAX_TABLE_RECORDS or (
            table.bytes >= budget and text not in table
        ):
            yield from rows_to_columns(_iter_spill_rows(table))
            table = TextHashTable(hash_text)
        table.add(*record, text)
    yield from rows_to_columns(_iter_spill_rows(table))


def _iter_spill_rows(table: TextHashTable) -> Iterator[tuple]:
    for group in table.groups:
        leader, _ = group.best()
        leader_payload = (
            group.copies,
            group.digest >> 1,
            len(group.text) + ROW_BYTES,
            group.text,
        )
        for record, doc_id in group.members:
            payload = (
                leader_payload if record == leader else (None,) * len(leader_payload)
            )
            yield record, doc_id, leader, group.text_key, *payload


def _deduplicate_bucket(bucket: pa.RecordBatch) -> Iterator[Columns]:
    """Return each record's deduplication result. The bucket must hold all records for its texts."""
    table = TextHashTable()
    for record in batches_to_rows([bucket.select(list(_RECORD_COLUMNS))]):
        table.add(*record)
    return rows_to_columns(
        row for group in table.groups for row in _iter_result_rows(group)
    )


def _iter_result_rows(group: DuplicateGroup) -> Iterator[tuple]:
    result = (*group.best(), group.copies, hashlib.sha256(group.text).hexdigest())
    return ((record, *result) for record, _ in group.members)
