"""Mix sources to target weights, using pivotal sampling to round per-document copy counts.

A source upsampled to 1.3 times its word count needs an expected 1.3 copies of each document. The
pivotal method (Deville and Tillé, 1998) randomly transfers fractional mass between two undecided
documents, preserving both expectations, until one has a whole copy or none. Mass is measured in
words, so a source's total is conserved and only its last undecided document has to be rounded.

Sampling runs as a tree reduction. Each node processes a bounded number of documents in one task
and passes the remaining undecided document to its parent.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.llm.corpus import (
    document_join_condition,
    broadcast_if_small,
    staging,
    text_key,
    select_texts,
)
from spanhouse.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_bytes,
    map_batches,
    map_groups,
)
from spanhouse.llm.words import CASE_SENSITIVE, TokenizedTexts
from spanhouse.operators.keys import number_rows
from spanhouse.operators.skew import lookup_join, materialize_with_sizes
from spanhouse.session import WorkingTables, materialize

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Mass is stored as a fixed-point integer, so that transfers lose none of it to rounding.
_MASS_PER_WORD = 1 << 30

_SIZES_SCHEMA = "doc_id long, text_key long, source string, size long"
_UNITS_SCHEMA = "doc_id long, text_key long, source_no long, size long, node long, copies long, mass long"


def cycle_weights(*weights: float) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, in code-point order with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, "rank", [F.asc_nulls_last("source")]).rows
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[index]
        ).drop("rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Compute the integer number of copies of each document to include in the mix.

    A budget of ``scale`` times the total word count is allocated to the sources by weight. Each is
    capped at ``max_copies`` times its own word count, and the excess is redistributed to the rest.
    A source's sampled word count differs from its target by at most half of one document. The plan
    is deterministic for the same rows and ``seed``, regardless of partitioning.

    Returns one row per input row, including duplicates and null ids, with ``doc_id``, ``text_key``,
    ``source``, ``size`` (word count), ``source_size``, ``target`` and ``copies``. A null source is
    treated as a regular source. A null or empty text has size 0 and is never sampled.
    """
    if fan_in < 2:
        raise ValueError("a node of the reduction tree needs room for two children")
    with staging(docs.sparkSession) as tables:
        texts = select_texts(
            docs, text_key(docs), docs["source"].cast("string").alias("source")
        )
        sizes = tables.save(map_batches(texts, _count_document_words, _SIZES_SCHEMA))
        source_totals = sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("nodes"),
        )
        sources = tables.save(
            weigh(source_totals).withColumn(
                "source_no", F.monotonically_increasing_id()
            )
        )
        summary = sources.agg(F.count("*"), F.sum("source_size"), F.max("nodes"))
        num_sources, total_words, max_nodes = summary.first()
        sources = _with_source_targets(sources, scale * (total_words or 0), max_copies)

        # Wrap the join key in a struct to make the join null-safe.
        join_inputs = (
            df.withColumn("source", F.struct("source")) for df in (sizes, sources)
        )
        units = _build_sampling_units(
            lookup_join(*join_inputs, ["source"], num_sources), max_copies, seed
        )
        sampled = _tree_reduce(units, max_nodes or 1, fan_in, seed, tables)
        plan = lookup_join(sampled, sources, ["source_no"], num_sources)
        return materialize(
            plan.select(
                "doc_id",
                "text_key",
                "source",
                "size",
                "source_size",
                "target",
                "copies",
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, by its copy count in ``plan``.

    Rows with the same id, text and source are indistinguishable, so one of them is replicated by
    their combined copy count. Those copies are distributed across all tasks to avoid skew.
    """
    copy_counts = plan.groupBy(
        F.col("doc_id").alias("doc_id"),
        "text_key",
        F.xxhash64("source").alias("source_key"),
    ).agg(F.sum("copies").alias("copies"), F.count("*").alias("twins"))
    copy_counts = materialize(copy_counts.filter(F.col("copies") > 0))
    num_keys, max_rows_per_key = copy_counts.agg(F.count("*"), F.max("twins")).first()
    copy_counts = broadcast_if_small(copy_counts, num_keys)
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    same_source = F.xxhash64(rows["source"].cast("string")) == copy_counts["source_key"]
    selected = rows.join(
        copy_counts, document_join_condition(rows, copy_counts) & same_source
    ).select("row", copy_counts["*"])
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    if (max_rows_per_key or 1) == 1:
        return selected.select("row", copy_number).select("row.*")
    non_duplicates = (
        selected.filter("twins = 1").select("row", copy_number).select("row")
    )
    deduplicated = selected.filter("twins > 1").dropDuplicates(
        ["doc_id", "text_key", "source_key"]
    )
    return non_duplicates.union(
        materialize_with_sizes(deduplicated.select("row", "copies"), "copies").rows
    ).select("row.*")


def pivotal_sample(
    masses: Sequence[int], capacities: Sequence[int], rng: random.Random
) -> list[int]:
    """Transfer mass between pairs of units until at most one is neither empty nor at capacity.

    Preserves the total mass and each unit's expected mass.
    """
    masses, pivot = list(masses), None
    for unit, capacity in enumerate(capacities):
        if pivot is not None and 0 < masses[unit] < capacity:
            gain = min(capacities[pivot] - masses[pivot], masses[unit])
            loss = min(masses[pivot], capacity - masses[unit])
            delta = gain if rng.randrange(gain + loss) < loss else -loss
            masses[pivot] += delta
            masses[unit] -= delta
            if masses[pivot] in (0, capacities[pivot]):
                pivot = None
        if 0 < masses[unit] < capacity:
            pivot = unit
    return masses


def _count_document_words(batches: Batches) -> Iterator[Columns]:
    for chunk in rebatch_by_bytes(batches):
        yield *chunk.columns[:-1], TokenizedTexts.of(
            chunk["text"], CASE_SENSITIVE
        ).counts


def _with_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count by weighted water-filling of the budget, capped per source."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _build_sampling_units(docs: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Compute each document's tree node, guaranteed copy count and remaining fractional mass."""
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    copies = F.least(F.floor(rate), F.lit(max_copies))
    return docs.select(
        "doc_id",
        "text_key",
        "source_no",
        "size",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key", "size"), "nodes").alias(
            "node"
        ),
        copies.alias("copies"),
        F.round((rate - copies) * F.col("size") * _MASS_PER_WORD)
        .cast("long")
        .alias("mass"),
    )


def _tree_reduce(
    units: DataFrame, num_nodes: int, fan_in: int, seed: int, tables: WorkingTables
) -> DataFrame:
    """Run pivotal sampling up the reduction tree, one level at a time.

    Documents assigned to the root (node 0) are held back until the last step. They provide enough
    mass to resolve the large documents that tend to remain undecided, so the document that is
    finally rounded is usually small.
    """
    decided = []
    while num_nodes > 1:
        non_root = units.filter(F.col("node") > 0)
        sampled = tables.save(
            map_groups(
                non_root,
                ["source_no", "node"],
                partial(_sample_node, seed=seed),
                _UNITS_SCHEMA,
            )
        )
        decided.append(sampled.filter(F.col("mass") == 0))
        undecided = sampled.filter(F.col("mass") > 0).withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
        units = units.filter(F.col("node") == 0).union(undecided)
        num_nodes = (num_nodes - 1) // fan_in + 1
    root_results = map_groups(
        units, ["source_no", "node"], partial(_sample_node, seed=seed), _UNITS_SCHEMA
    )
    return reduce(DataFrame.union, decided, root_results)


def _sample_node(units: pa.RecordBatch, seed: int) -> Iterator[Columns]:
    """Sample one node's documents, largest first. The root rounds the last undecided one."""
    sort_keys = ("size", "doc_id", "text_key", "mass")
    units = units.sort_by([(name, "descending") for name in sort_keys])
    node = units["node"][0].as_py()
    rng = random.Random(
        f"{seed} {node} {units.select(sort_keys).slice(0, 1).to_pylist()}"
    )
    capacities = units["size"].to_numpy() * _MASS_PER_WORD
    masses = pa.array(
        pivotal_sample(units["mass"].to_pylist(), capacities.tolist(), rng)
    ).to_numpy()
    is_selected = (masses > 0) & (masses >= (capacities if node else capacities // 2))
    residual_mass = masses * (~is_selected & (node > 0))
    yield *units.columns[:-2], units["copies"].to_numpy() + is_selected, residual_mass
