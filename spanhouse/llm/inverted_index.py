"""Positional inverted index with phrase and proximity search.

The index is a table partitioned by document into *segments* of bounded size. Each segment numbers
its words consecutively and stores one posting list (``positions``) per ``term``, which bounds list
length even for the most frequent term. The row with the empty term is the segment's directory: its
``positions`` holds the document offsets, and ``ids`` and ``keys`` identify the documents.

Query phrases are indexed in the same way. Joining the two indexes on the term selects the required
posting lists, and each (segment, phrase block) pair is then searched by a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.llm.arrays import (
    flatten_lists,
    merge_spans,
    run_ids_from_lengths,
    concat_ranges,
)
from spanhouse.llm.corpus import repartition_if_small, text_key, text_or_empty
from spanhouse.llm.tasks import (
    MEGABYTE,
    ROW_BYTES,
    Batches,
    Columns,
    rebatch_by_bytes,
    slice_by_weight,
    map_batches,
    map_groups,
)
from spanhouse.llm.words import ALPHANUMERIC, TokenizedTexts
from spanhouse.session import shuffle_partitions

_DIRECTORY_TERM = ""
_MAX_BROADCAST_BYTES = 64 * MEGABYTE
_CANDIDATE_BATCH_SIZE = 500_000
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def build_index(
    docs: DataFrame, id_column: str = "doc_id", segment_bytes: int = 8 * MEGABYTE
) -> DataFrame:
    """Build the inverted index. Write it to a table and read it back before searching.

    Words are runs of ASCII alphanumeric and non-ASCII characters; only A-Z are lowercased. Each
    row is indexed as a separate document, regardless of its id.
    """
    input_df = docs.select(
        docs[id_column].alias("id"), text_key(docs), text_or_empty(docs).alias("text")
    )
    schema = (
        "segment long, term string, positions array<int>,"
        f" ids array<{input_df.schema['id'].dataType.simpleString()}>, keys array<long>"
    )
    return map_batches(
        repartition_if_small(input_df),
        partial(_build_segments, segment_bytes=segment_bytes),
        schema,
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``segment``, ``row`` in it, ``doc_id``, ``text_key`` and ``n_words``."""
    stops = F.slice("positions", 2, F.size("ids")).alias("stops")
    starts = F.slice("positions", 1, F.size("ids")).alias("starts")
    entries = F.posexplode(F.arrays_zip("ids", "keys", starts, stops)).alias(
        "row", "entry"
    )
    directory_df = index.filter(F.col("term") == _DIRECTORY_TERM).select(
        "segment", entries
    )
    return directory_df.select(
        "segment",
        "row",
        F.col("entry.ids").alias("doc_id"),
        F.col("entry.keys").alias("text_key"),
        (F.col("entry.stops") - F.col("entry.starts")).cast("long").alias("n_words"),
    )


def search(
    index: DataFrame, phrases: DataFrame, window: int, slop: int = 0
) -> DataFrame:
    """Search ``index`` for every ``window``-word n-gram of the items indexed in ``phrases``.

    Shorter items are matched in full, and items with no words are skipped. A match contains the
    window's words in order, with at most ``slop`` intervening words; it is ``exact`` if there are
    none. Each result has the document's ``segment``, ``row`` and ``doc_id``, the ``item_id``, and
    the matched word span from ``start`` to ``stop`` (exclusive). Overlapping matches may be merged
    if all their other columns are equal.
    """
    query_terms = phrases.select(
        F.col("segment").alias("block"),
        "term",
        F.col("positions").alias("slots"),
        F.col("ids").alias("item_ids"),
    )
    id_types = (
        df.schema["ids"].dataType.elementType.simpleString() for df in (index, phrases)
    )
    schema = "segment long, row int, doc_id {}, item_id {}, start int, stop int, exact boolean"
    postings_df = lookup_posting_lists(index.drop("keys"), query_terms)
    search_fn = partial(_search_segment, window=window, slop=slop)
    return map_groups(
        postings_df, ["segment", "block"], search_fn, schema.format(*id_types)
    )


def lookup_posting_lists(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Join ``index`` with ``query_terms`` on ``term``, broadcasting the latter if small enough.

    A frequent term has a long posting list in every segment, which would overload a single task.
    To avoid this skew, the shuffle join salts the key by segment and replicates the query terms
    for each salt value (``lane``).
    """
    row_bytes = ROW_BYTES + F.octet_length(F.to_json(F.struct("*")))
    if (query_terms.agg(F.sum(row_bytes)).first()[0] or 0) <= _MAX_BROADCAST_BYTES:
        return index.join(F.broadcast(query_terms), "term")
    num_segments = index.filter(F.col("term") == _DIRECTORY_TERM).count()
    num_salts = F.lit(max(min(num_segments, shuffle_partitions(index.sparkSession)), 1))
    salted_df = index.withColumn("lane", F.pmod(F.hash("segment"), num_salts))
    replicated_df = query_terms.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return salted_df.join(replicated_df.hint("merge"), ["term", "lane"]).drop("lane")


def _build_segments(batches: Batches, segment_bytes: int) -> Iterator[Columns]:
    for batch_index, batch in enumerate(rebatch_by_bytes(batches, segment_bytes)):
        segment_id = TaskContext.get().partitionId() << _POSITION_BITS | batch_index
        words = TokenizedTexts.of(batch["text"], ALPHANUMERIC)
        id_columns = ([batch[name].to_pylist()] for name in ("id", "text_key"))
        yield [segment_id], [_DIRECTORY_TERM], [words.bounds.tolist()], *id_columns

        terms, term_ids = words.vocabulary()
        postings = term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(words))
        postings.sort()
        offsets = np.append(0, np.cumsum(np.bincount(term_ids))).astype(np.int32)
        positions = pa.ListArray.from_arrays(offsets, postings.astype(np.int32))
        nulls = pa.nulls(len(terms))
        yield np.full(len(terms), segment_id), terms, positions, nulls, nulls


class _Postings:
    """A segment's posting lists, stored as one sorted array of packed (term id, position) keys."""

    def __init__(self, lists: pa.ListArray):
        self.positions, self.lengths = flatten_lists(lists)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        keys = run_ids_from_lengths(self.lengths) << _POSITION_BITS | self.positions
        self._keys = np.concatenate([[-1 << 62], keys, [1 << 62]])

    def next_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a large sentinel."""
        base = term_ids << _POSITION_BITS
        return self._keys[np.searchsorted(self._keys, base + positions)] - base

    def last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or a large negative sentinel."""
        base = term_ids << _POSITION_BITS
        return self._keys[np.searchsorted(self._keys, base + positions) - 1] - base


@dataclass(frozen=True)
class _Windows:
    """The distinct windows of the query items, limited to those whose terms all occur in a segment.

    ``terms`` has one row of term ids per window; entries beyond the window's width are padding.
    ``by_rarity`` holds each window's offsets in ascending order of posting list length.
    """

    items: np.ndarray
    widths: np.ndarray
    terms: np.ndarray
    by_rarity: np.ndarray

    @classmethod
    def of(
        cls,
        slots: pa.ListArray,
        bounds: np.ndarray,
        width: int,
        posting_lengths: np.ndarray,
    ):
        positions, counts = flatten_lists(slots)
        query_term_ids = np.full(bounds[-1], -1)
        query_term_ids[positions] = run_ids_from_lengths(counts)
        item_lengths = np.diff(bounds)
        windows_per_item = np.where(
            item_lengths > 0, np.maximum(item_lengths - width + 1, 1), 0
        )
        items = run_ids_from_lengths(windows_per_item)
        widths = np.minimum(item_lengths[items], width)
        offsets = np.minimum(np.arange(width), widths[:, None] - 1)
        term_ids = query_term_ids[
            concat_ranges(bounds[:-1], windows_per_item)[:, None] + offsets
        ]
        unique_windows = np.unique(
            np.column_stack([items, widths, term_ids])[(term_ids >= 0).all(1)], axis=0
        )
        items = unique_windows[:, 0]
        widths = unique_windows[:, 1]
        term_ids = unique_windows[:, 2:]
        by_rarity = np.minimum(
            np.argsort(posting_lengths[term_ids], kind="stable"), widths[:, None] - 1
        )
        return cls(items, widths, term_ids, by_rarity)


def _search_segment(lists: pa.RecordBatch, window: int, slop: int) -> Iterator[Columns]:
    is_directory = pc.equal(lists["term"], _DIRECTORY_TERM)
    directory = lists.filter(is_directory)
    lists = lists.filter(pc.invert(is_directory))
    doc_bounds, item_bounds = (
        flatten_lists(directory[name])[0] for name in ("positions", "slots")
    )
    postings = _Postings(lists["positions"])
    windows = _Windows.of(lists["slots"], item_bounds, window, postings.lengths)

    for window_ids, starts, stops in _find_matches(postings, windows, slop):
        rows = np.searchsorted(doc_bounds, starts, side="right") - 1
        within_doc = stops <= doc_bounds[rows + 1]
        is_exact = stops - starts == windows.widths[window_ids]
        # Shift each (item, match type, document) into a disjoint range so only its own spans merge.
        group_offsets = (
            (2 * windows.items[window_ids] + is_exact) << _POSITION_BITS
        ) + rows
        starts, stops = merge_spans(
            (group_offsets + starts)[within_doc], (group_offsets + stops)[within_doc]
        )
        items, is_exact = np.divmod(starts >> _POSITION_BITS, 2)
        doc_offsets = doc_bounds + np.arange(len(doc_bounds))
        rows = np.searchsorted(doc_offsets, starts & _POSITION_MASK, side="right") - 1
        yield (
            np.full(len(rows), directory["segment"][0].as_py()),
            rows,
            directory["ids"].flatten().take(rows),
            directory["item_ids"].flatten().take(items),
            (starts & _POSITION_MASK) - doc_offsets[rows],
            (stops & _POSITION_MASK) - doc_offsets[rows],
            is_exact.astype(bool),
        )


def _find_matches(
    postings: _Postings, windows: _Windows, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield window ids and their matching spans, processing candidates in bounded batches.

    Every position of a window's rarest term is a candidate. The other posting lists, shortest
    first, are shifted by their offset in the window and intersected with the remaining candidates.
    """
    all_window_ids = np.arange(len(windows.items))
    rarest_terms = windows.terms[all_window_ids, windows.by_rarity[:, 0]]
    for batch_slice in slice_by_weight(
        postings.lengths[rarest_terms], _CANDIDATE_BATCH_SIZE
    ):
        counts = postings.lengths[rarest_terms[batch_slice]]
        window_ids = np.repeat(all_window_ids[batch_slice], counts)
        anchors = postings.positions[
            concat_ranges(postings.offsets[rarest_terms[batch_slice]], counts)
        ]
        candidate_starts = anchors - windows.by_rarity[window_ids, 0]
        for offsets in windows.by_rarity.T[1:]:
            expected = candidate_starts + offsets[window_ids]
            actual = postings.next_from(
                windows.terms[window_ids, offsets[window_ids]], expected - slop
            )
            within_slop = actual <= expected + slop
            window_ids = window_ids[within_slop]
            candidate_starts = candidate_starts[within_slop]
        yield _find_tightest_matches(
            postings, windows, window_ids, candidate_starts, slop
        )


def _find_tightest_matches(
    postings: _Postings,
    windows: _Windows,
    window_ids: np.ndarray,
    candidate_starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand each anchor to the shortest in-order match of its window; keep those within ``slop``."""
    anchor_offsets = windows.by_rarity[window_ids, 0]
    widths = windows.widths[window_ids]
    anchors = candidate_starts + anchor_offsets
    first, last = anchors.copy(), anchors.copy()
    max_span = windows.terms.shape[1] + slop
    for step in range(1, windows.terms.shape[1]):
        left = np.flatnonzero((anchor_offsets >= step) & (first > anchors - max_span))
        term_ids = windows.terms[window_ids[left], anchor_offsets[left] - step]
        first[left] = postings.last_before(term_ids, first[left])
        right = np.flatnonzero(
            (anchor_offsets + step < widths) & (last < anchors + max_span)
        )
        term_ids = windows.terms[window_ids[right], anchor_offsets[right] + step]
        last[right] = postings.next_from(term_ids, last[right] + 1)
    within_slop = last + 1 - first <= widths + slop
    return window_ids[within_slop], first[within_slop], last[within_slop] + 1
