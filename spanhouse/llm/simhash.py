"""Near-duplicate detection using SimHash fingerprints indexed in BK-trees.

A single tree of all fingerprints would not fit in memory, and querying every shard's tree with
every fingerprint would take quadratic time. Instead, the bits are split into ``radius + 2`` blocks.
Two fingerprints within the Hamming radius match on at least two blocks, so they share one of the
*buckets* keyed by each pair of blocks. Oversized buckets are split again on the remaining bits.
Buckets are packed into shards, and each fingerprint probes only its own shards' trees. No edges
are missed, and tree size stays bounded regardless of the number of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spanhouse.functions.literals import create_local_df
from spanhouse.llm.arrays import run_ids_from_lengths, concat_ranges
from spanhouse.llm.bk_tree import BKTree
from spanhouse.llm.components import connected_components, compute_star_edges
from spanhouse.llm.corpus import (
    filter_kept_rows,
    broadcast_if_small,
    staging,
    text_key,
    select_texts,
)
from spanhouse.llm.tasks import (
    MEGABYTE,
    Batches,
    Columns,
    rebatch_by_bytes,
    map_batches,
)
from spanhouse.llm.words import LOWER_CASE, TokenizedTexts
from spanhouse.operators.skew import salted_join
from spanhouse.session import WorkingTables, materialize

_HASH_SEED = 42

# Lookup table: row b holds the 8 bits of byte b, least significant first.
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and 64-bit ``fingerprint`` as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Text is
    split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle`` words is a
    single shingle, and a text that is null or has no words gets fingerprint 0.
    """
    schema = "doc_id long, text_key long, fingerprint long"
    return map_batches(
        select_texts(docs, text_key(docs)),
        partial(_compute_fingerprints, shingle=shingle),
        schema,
    )


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, tree_size: int = 512
) -> DataFrame:
    """Cluster rows into connected components of fingerprints within Hamming distance ``radius``.

    Returns the columns of ``fingerprints`` plus ``component_id``, the component's smallest id (null
    if all its ids are null), and ``kept``, which is true for exactly one row with that id. Texts
    without words form a component like any other. Each shard's tree has about ``tree_size`` nodes.
    """
    with staging(docs.sparkSession) as tables:
        rows = fingerprints(docs, shingle).withColumn(
            "row", F.monotonically_increasing_id()
        )
        rows = tables.save(rows)
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "row"
        )
        distinct_df = tables.save(
            rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = find_near_duplicate_edges(
            distinct_df.select("fingerprint"), radius, tree_size, tables
        )
        roots = connected_components(edges, tables).withColumnRenamed(
            "node", "fingerprint"
        )
        components = distinct_df.join(roots, "fingerprint", "left")
        components = tables.save(
            components.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = components.groupBy("root").agg(F.min("first").alias("first"))
        row_count = rows.count()
        labels = salted_join(
            components.drop("first"), representatives, ["root"], left_rows=row_count
        )
        return materialize(
            salted_join(rows, labels, ["fingerprint"], left_rows=row_count).select(
                "doc_id",
                "text_key",
                "fingerprint",
                F.col("first.doc_id").alias("component_id"),
                (F.col("row") == F.col("first.row")).alias("kept"),
            )
        )


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps per component, with all its columns."""
    return filter_kept_rows(docs, find_near_duplicates(docs, shingle, radius))


def find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, tree_size: int, tables: WorkingTables
) -> DataFrame:
    """Return edges that connect distinct fingerprints within ``radius``, directly or transitively.

    No other fingerprints are connected. The shard trees are broadcast if their total node count is
    small enough; otherwise each tree is shuffled only to the task that holds its probes.
    """
    members = _assign_candidate_buckets(distinct_df, radius, tree_size, tables)
    node_count = members.count()
    shard = F.pmod("bucket", F.lit(max(math.ceil(node_count / tree_size), 1))).alias(
        "shard"
    )
    probes = members.groupBy(shard).agg(F.collect_set("fingerprint").alias("probes"))
    schema = "shard long, nodes array<long>, edges array<long>"
    trees = broadcast_if_small(
        tables.save(map_batches(probes, _build_trees, schema)), node_count
    )
    queries = probes.join(trees, "shard").select("probes", "nodes", "edges")
    return map_batches(
        queries,
        partial(_search_trees, radius=radius),
        "fingerprint long, neighbour long",
    )


def _compute_fingerprints(batches: Batches, shingle: int) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, MEGABYTE):
        words = TokenizedTexts.of(batch["text"], LOWER_CASE)
        shingle_counts = np.where(
            words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0
        )
        rows, starts = run_ids_from_lengths(shingle_counts), concat_ranges(
            words.bounds[:-1], shingle_counts
        )
        stops = np.minimum(starts + shingle, words.bounds[rows + 1])
        slices = map(
            slice, words.edges[starts].tolist(), (words.edges[stops] - 1).tolist()
        )
        hashes = map(
            xxh64_intdigest, map(words.data.__getitem__, slices), repeat(_HASH_SEED)
        )
        byte_columns = (
            np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8).T
        )
        histograms = (
            np.bincount(rows * 256 + column, minlength=256 * len(batch))
            for column in byte_columns
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
        )
        bits = np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little")
        yield batch["doc_id"], batch["text_key"], bits.view("<i8")


def _assign_candidate_buckets(
    distinct_df: DataFrame, radius: int, max_bucket_size: int, tables: WorkingTables
) -> DataFrame:
    """Return all (``fingerprint``, ``bucket``) assignments, excluding singleton buckets."""
    initial_masks = F.lit(_refine_mask(0, radius)).cast("array<long>")
    pending = distinct_df.select(
        "fingerprint",
        F.lit(0).cast("long").alias("bucket"),
        F.explode(initial_masks).alias("finer"),
    )
    members = []
    while True:
        fixed_bits = F.col("fingerprint").bitwiseAND(F.col("finer"))
        bucketed = pending.select(
            "fingerprint",
            F.col("finer").alias("mask"),
            F.xxhash64("bucket", "finer", fixed_bits).alias("bucket"),
        )
        bucket_sizes = bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
        candidates = tables.save(salted_join(bucketed, bucket_sizes, ["bucket"]))
        should_split = (F.col("count") > max_bucket_size) & (
            64 - F.bit_count("mask") >= radius + 2
        )
        members.append(candidates.filter(~should_split).select("fingerprint", "bucket"))
        oversized = candidates.filter(should_split)
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.union, members)
        refinements = [
            (mask, refined) for mask in masks for refined in _refine_mask(mask, radius)
        ]
        refinements_df = create_local_df(
            distinct_df.sparkSession, refinements, "mask long, finer long"
        )
        pending = oversized.join(
            broadcast_if_small(refinements_df, len(refinements)), "mask"
        )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split a signed mask's unset bits into ``radius + 2`` blocks and extend it with each pair."""
    free_bits = [
        1 << bit if bit < 63 else -1 << bit for bit in range(64) if not mask >> bit & 1
    ]
    blocks = [sum(free_bits[block :: radius + 2]) for block in range(radius + 2)]
    return [mask | first | second for first, second in combinations(blocks, 2)]


def _build_trees(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        trees = [BKTree.of(members.values.to_numpy()) for members in batch["probes"]]
        yield batch["shard"], [tree.fingerprints for tree in trees], [
            tree.edges for tree in trees
        ]


def _search_trees(batches: Batches, radius: int) -> Iterator[Columns]:
    for batch in batches:
        for query in zip(*batch.columns):
            probes, nodes, edges = (field.values.to_numpy() for field in query)
            yield compute_star_edges(*BKTree(nodes, edges).within(probes, radius))
