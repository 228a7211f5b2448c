"""Deduplicate long word sequences across a corpus using suffix automata.

The reference text is split into shards, each with a suffix automaton. Documents are streamed
through the automata, whose matching statistics give the maximal duplicate spans. Matching every
document against the whole corpus would take quadratic time, so hashes are used to generate
candidates first. A word is removed only after an exact match in an automaton, never on hash alone.

1. Identical windows share an *anchor*, their minimum n-gram hash (minimizer). Regions of a
   document whose anchors occur more than once are extracted as *passages* of bounded length.
2. Each duplicate window in a passage is mapped to one earlier *source* passage containing the same
   hash. The source passages make up the reference text.
3. Each passage is matched against the shards that hold its sources. The most frequently queried
   automata are built once and broadcast; the rest are built by the tasks that need them.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanhouse.llm.arrays import (
    distinct,
    flatten_lists,
    merge_spans,
    hash_keys,
    run_ids_from_lengths,
    find_run_starts,
    rolling_hashes,
)
from spanhouse.llm.corpus import staging, text_key, select_texts
from spanhouse.llm.suffix_automaton import SuffixAutomaton
from spanhouse.llm.tasks import (
    MEGABYTE,
    Batches,
    Columns,
    rebatch_by_bytes,
    rows_to_columns,
    map_batches,
    map_groups,
    batches_to_rows,
)
from spanhouse.llm.words import CASE_SENSITIVE, TokenizedTexts
from spanhouse.operators.skew import lookup_join
from spanhouse.session import WorkingTables, materialize

_PASSAGE_WINDOWS = 512

# Hot shards are salted across several tasks, each matching about this many passages.
_PASSAGES_PER_TASK = 4096

_HALF_BITS = 32
_LOW_HALF_MASK = (1 << _HALF_BITS) - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 20,
    shard_bytes: int = MEGABYTE // 2,
    broadcast_shards: int = 8,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    Text is split on ASCII whitespace. "Earlier" means in a document with a smaller id, or at a
    lower offset in the same document. Duplicates are detected on the input, before any removal.
    Null ids sort first, and ties on id are broken by a hash of the text. Rows with the same id and
    text are treated as one document.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal spans of word
    offsets) and ``text`` (the remaining words, joined by single spaces). Null text has no words.
    Each shard holds about ``shard_bytes`` of reference text, and at most ``broadcast_shards``
    shards are broadcast.
    """
    texts_df = select_texts(docs, text_key(docs))
    with staging(docs.sparkSession) as tables:
        passages = _find_candidate_passages(texts_df, min_words, tables)
        source_pairs = tables.save(_find_source_passages(passages, min_words))
        spans = _find_duplicate_spans(
            passages, source_pairs, min_words, shard_bytes, broadcast_shards, tables
        )
        spans_by_doc = materialize(
            spans.groupBy(_document_key()).agg(F.collect_set("span").alias("spans"))
        )
    annotated = texts_df.select("doc_id", _document_key(), "text").join(
        spans_by_doc, "document", "left"
    )
    schema = (
        "doc_id long, n_words long, n_removed long,"
        " removed array<struct<start: long, stop: long>>, text string"
    )
    return map_batches(annotated.drop("document"), _cut, schema)


def _document_key() -> Column:
    return F.struct("doc_id", "text_key").alias("document")


def _find_candidate_passages(
    texts_df: DataFrame, width: int, tables: WorkingTables
) -> DataFrame:
    """Return passages covering every duplicated window, with ids assigned in corpus order."""
    keyed_df = texts_df.withColumn("route", F.coalesce("doc_id", "text_key"))
    schema = "anchor long, seen boolean, route long, span long"
    anchors = map_batches(
        keyed_df.select("route", "text"),
        partial(_extract_anchor_spans, width=width),
        schema,
    )
    is_duplicate = F.col("seen") | (F.count("*").over(Window.partitionBy("anchor")) > 1)
    candidates = anchors.withColumn("repeats", is_duplicate).where("repeats")
    candidates = tables.save(
        candidates.groupBy("route").agg(F.collect_set("span").alias("spans"))
    )
    schema = "doc_id long, text_key long, start long, text binary"
    passages = map_batches(
        keyed_df.join(candidates, "route"),
        partial(_extract_passages, width=width),
        schema,
    )
    ordered = tables.save(passages).orderBy("doc_id", "text_key", "start")
    return tables.save(
        map_batches(ordered, _assign_passage_ids, f"passage long, {schema}")
    )


def _extract_anchor_spans(batches: Batches, width: int) -> Iterator[Columns]:
    """Yield each run of windows that share an anchor as a span of window start offsets.

    Only an anchor's first run in a batch uses the anchor as its shuffle key. Later runs are known
    duplicates and get scattered keys, so a passage shared by many documents creates no hot key.
    """
    ngram_size = max(2 * width // 5, 1)
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts.of(batch["text"], CASE_SENSITIVE)
        ngram_hashes = hash_keys(rolling_hashes(words.hashes(), ngram_size))
        windows = words.window_starts(width)
        anchor_indices = _sliding_window_argmin(ngram_hashes, width - ngram_size + 1)[
            windows
        ]
        run_starts = find_run_starts(anchor_indices)
        rows = np.searchsorted(words.bounds, windows[run_starts], side="right") - 1
        starts = windows[run_starts] - words.bounds[rows]
        spans = starts << _HALF_BITS | starts + np.diff(run_starts, append=len(windows))
        join_keys = batch["route"].to_numpy()[rows]
        anchors = ngram_hashes[anchor_indices[run_starts]]
        first_indices = _first_occurrence_indices(anchors)
        shuffle_keys = np.where(
            first_indices == np.arange(len(anchors)),
            anchors,
            hash_keys(join_keys, spans),
        )
        yield shuffle_keys.view(np.int64), np.bincount(first_indices)[
            first_indices
        ] > 1, join_keys, spans


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the argmin of each window of ``width`` hashes by doubling, on their upper 32 bits."""
    minima = hashes >> _HALF_BITS << _HALF_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _LOW_HALF_MASK).astype(np.int64)


def _first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each hash."""
    codes, _ = pd.factorize(hashes)
    return find_run_starts(np.maximum.accumulate(codes))[codes]


def _extract_passages(batches: Batches, width: int) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts.of(batch["text"], CASE_SENSITIVE)
        passages = []
        for row, span_start, span_stop in zip(
            *(array.tolist() for array in _merge_spans(batch["spans"]))
        ):
            doc_start, doc_stop = words.bounds[row : row + 2].tolist()
            span_stop = min(span_stop, doc_stop - doc_start - width + 1)
            for start in range(span_start, span_stop, _PASSAGE_WINDOWS):
                stop = min(start + _PASSAGE_WINDOWS, span_stop) + width - 1
                passages.append(
                    (row, start, words.joined(doc_start + start, doc_start + stop))
                )
        for rows, starts, texts in rows_to_columns(passages):
            yield *batch.select(["doc_id", "text_key"]).take(
                list(rows)
            ).columns, starts, texts


def _assign_passage_ids(batches: Batches) -> Iterator[Columns]:
    """Deduplicate a partition's sorted passages and assign them increasing ids."""
    passages = (passage for passage, _ in groupby(batches_to_rows(batches)))
    first_id = TaskContext.get().partitionId() << _HALF_BITS
    return rows_to_columns(
        (passage_id, *passage) for passage_id, passage in enumerate(passages, first_id)
    )


def _find_source_passages(passages: DataFrame, width: int) -> DataFrame:
    """Return distinct (``passage``, ``source``) pairs for all windows whose hash occurs earlier."""
    schema = "window long, passage long, source long"
    windows = map_batches(
        passages.select("passage", "text"), partial(_hash_windows, width=width), schema
    )
    earliest = F.min("passage").over(Window.partitionBy("window"))
    source = F.coalesce("source", F.when(earliest < F.col("passage"), earliest))
    return windows.select("passage", source.alias("source")).dropna().distinct()


def _hash_windows(batches: Batches, width: int) -> Iterator[Columns]:
    """Yield each window hash's first occurrence per batch, then sources for in-batch duplicates."""
    for batch in rebatch_by_bytes(batches):
        batch = batch.sort_by("passage")
        words = TokenizedTexts.of(batch["text"], CASE_SENSITIVE)
        passage_ids = batch["passage"].to_numpy()
        rows = run_ids_from_lengths(words.counts - width + 1)
        hashes = rolling_hashes(words.hashes(), width)[words.window_starts(width)]
        first_indices = _first_occurrence_indices(hashes)
        is_first = first_indices == np.arange(len(hashes))
        yield hashes[is_first].view(np.int64), passage_ids[rows[is_first]], pa.nulls(
            is_first.sum()
        )
        pairs = distinct(rows[~is_first] << _HALF_BITS | rows[first_indices[~is_first]])
        duplicate_ids = passage_ids[pairs >> _HALF_BITS]
        source_ids = passage_ids[pairs & _LOW_HALF_MASK]
        yield hash_keys(duplicate_ids, source_ids).view(
            np.int64
        ), duplicate_ids, source_ids


def _find_duplicate_spans(
    passages: DataFrame,
    source_pairs: DataFrame,
    width: int,
    shard_bytes: int,
    broadcast_shards: int,
    tables: WorkingTables,
) -> DataFrame:
    """Match each passage against the automata of its sources and return its duplicate spans."""
    sources = source_pairs.select(F.col("source").alias("passage")).distinct()
    reference = tables.save(passages.join(sources, "passage"))
    total_bytes = F.sum(F.octet_length("text"))
    shard_count = max(
        math.ceil((reference.agg(total_bytes).first()[0] or 0) / shard_bytes), 1
    )

    def assign_shard(column_name: str) -> Column:
        return F.pmod(F.xxhash64(column_name), F.lit(shard_count)).alias("shard")

    reference = reference.select(assign_shard("passage"), "*")
    queries = source_pairs.select(assign_shard("source"), "passage").distinct()
    shards = reference.groupBy("shard").agg(total_bytes.alias("bytes"))
    shards = tables.save(shards.join(queries.groupBy("shard").count(), "shard"))
    broadcastable = shards.where(F.col("bytes") <= 2 * shard_bytes).orderBy(
        F.desc("count"), "shard"
    )
    is_broadcast = F.col("shard").isin(
        [row["shard"] for row in broadcastable.take(broadcast_shards)]
    )
    automata_df = map_groups(
        reference.where(is_broadcast),
        ["shard"],
        _build_shard_automaton,
        "shard long, automaton binary",
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))

    salt_counts = shards.select(
        "shard", F.ceil(F.col("count") / _PASSAGES_PER_TASK).alias("lanes")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    build_df = lookup_join(
        reference.where(~is_broadcast), salt_counts, ["shard"], shard_count
    )
    build_df = build_df.withColumn("lane", all_salts).withColumn(
        "streamed", F.lit(False)
    )
    probe_df = lookup_join(queries, salt_counts, ["shard"], shard_count).join(
        passages, "passage"
    )
    probe_df = probe_df.withColumns(
        {"lane": F.pmod(F.hash("passage"), "lanes"), "streamed": F.lit(True)}
    )
    sort_keys = ("shard", "lane", "streamed", "passage")
    combined_df = build_df.unionByName(probe_df).select(
        *sort_keys, "text", "doc_id", "text_key", "start"
    )
    combined_df = combined_df.repartition("shard", "lane").sortWithinPartitions(
        *sort_keys
    )
    match = partial(_match, width=width, automata=automata)
    return map_batches(combined_df, match, "doc_id long, text_key long, span long")


def _build_shard_automaton(shard: pa.RecordBatch) -> Iterator[Columns]:
    passages = sorted(batches_to_rows([shard.select(["passage", "text"])]))
    automaton = SuffixAutomaton(
        (passage_id, text.split()) for passage_id, text in passages
    )
    yield shard["shard"][:1], [pickle.dumps(automaton)]


def _match(batches: Batches, width: int, automata: Broadcast) -> Iterator[Columns]:
    """Build or load the automaton for each salted shard and match the probe passages against it.

    Within each (``shard``, ``lane``) group, reference passages must precede probe passages.
    """
    for (shard, _, is_probe), rows in groupby(
        batches_to_rows(batches), itemgetter(0, 1, 2)
    ):
        passages = (row[3:] for row in rows)
        if not is_probe:
            automaton = SuffixAutomaton(
                (passage_id, text.split()) for passage_id, text, *_ in passages
            )
            continue
        if shard in automata.value:
            automaton = pickle.loads(automata.value[shard])
        yield from rows_to_columns(
            (doc_id, key, span)
            for passage_id, text, doc_id, key, start in passages
            for span in _find_maximal_matches(
                automaton, passage_id, text.split(), start, width
            )
        )


def _find_maximal_matches(
    automaton: SuffixAutomaton,
    passage_id: int,
    words: list[bytes],
    origin: int,
    width: int,
) -> list[int]:
    lengths = np.fromiter(
        automaton.matching_statistics(passage_id, words), np.int64, len(words)
    )
    match_ends = np.flatnonzero((lengths >= width) & (np.diff(lengths, append=0) <= 0))
    stops = origin + match_ends + 1
    return ((stops - lengths[match_ends]) << _HALF_BITS | stops).tolist()


def _cut(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts.of(batch["text"], CASE_SENSITIVE)
        rows, starts, stops = _merge_spans(batch["spans"])
        removed: list[list[tuple[int, int]]] = [[] for _ in range(len(batch))]
        for row, start, stop in zip(rows.tolist(), starts.tolist(), stops.tolist()):
            removed[row].append((start, stop))
        deduped_texts = map(
            partial(_remove_spans, words),
            words.bounds.tolist(),
            words.counts.tolist(),
            removed,
        )
        removed_counts = np.bincount(rows, stops - starts, len(batch)).astype(np.int64)
        yield batch["doc_id"], words.counts, removed_counts, removed, list(
            deduped_texts
        )


def _remove_spans(
    words: TokenizedTexts, origin: int, count: int, spans: list[tuple[int, int]]
) -> str:
    bounds = [0, *(bound for span in spans for bound in span), count]
    parts = (
        words.joined(origin + start, origin + stop)
        for start, stop in zip(bounds[::2], bounds[1::2])
    )
    return b" ".join(filter(None, parts)).decode(errors="replace")


def _merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's list of packed spans and return the row indices, starts and stops."""
    packed, counts = flatten_lists(spans)
    row_prefixes = run_ids_from_lengths(counts) << _HALF_BITS
    starts, stops = merge_spans(
        row_prefixes | packed >> _HALF_BITS, row_prefixes | packed & _LOW_HALF_MASK
    )
    return starts >> _HALF_BITS, starts & _LOW_HALF_MASK, stops & _LOW_HALF_MASK
