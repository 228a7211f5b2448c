"""A hierarchical Pitman-Yor bigram language model (Teh, 2006) for perplexity scoring.

In the Chinese restaurant representation, each context word has a restaurant whose customers are
the tokens that follow it. Each of its tables adds one customer to a shared root (unigram)
restaurant, whose base distribution is uniform over the vocabulary plus one unknown word. A Gibbs
sampler alternates between the two levels, and a token's probability is its predictive probability
averaged over several samples.

The model is not pruned. Words are identified by a 64-bit hash and partitioned into shards. A bigram
of two common words is partitioned by a hash of both, which spreads the most frequent contexts over
all shards; any other bigram is co-located with its rare word. In each sweep, bigram shards send
table counts to word shards, which resample the root and send back weights.

In stored and shuffled records, ``dish`` is the predicted word of a bigram and ``guests`` is a
word's customer count in the root restaurant.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanhouse.llm.arrays import distinct, hash_keys, find_run_starts
from spanhouse.llm.blocks import (
    BLOCK_SCHEMA,
    LARGE_BATCH_RECORDS,
    BlockTable,
    ShuffleReader,
    ShuffleWriter,
    Records,
    Shards,
    keep,
    sums,
)
from spanhouse.llm.corpus import staging, text_key, select_texts
from spanhouse.llm.seating import sample_table_counts
from spanhouse.llm.tasks import (
    MEGABYTE,
    Batches,
    Columns,
    rebatch_by_bytes,
    map_batches,
)
from spanhouse.llm.words import LOWER_CASE, TokenizedTexts
from spanhouse.operators.skew import lookup_join
from spanhouse.session import WorkingTables, materialize

# Hash of the end-of-text token, which is also the context of a text's first word.
_END_TOKEN = 0

_CHUNK_BYTES = 6 * MEGABYTE
_NUM_TAGS = 1 << 23

# A sweep does little work per shard, since most bigrams are singletons and are never resampled.
_SHARDS_PER_LIGHT_TASK = 4

# Approximate bytes per token, used to estimate the number of scoring tasks.
_TOKEN_BYTES = 6

_SCORE_SUMS_SCHEMA = (
    "doc long, tag long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Settings:
    """Model, sampler and partitioning settings. The same settings produce the same scores."""

    discount: float = 0.85
    strength: float = 20.0
    root_discount: float = 0.5
    root_strength: float = 1.0
    # Additive smoothing constant for the unigram baseline.
    smoothing: float = 0.1
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    shard_tokens: int = 3_000_000
    min_shards: int = 2
    fan_out: int = 256
    # The most frequent words get compact codes, and their stats are broadcast instead of looked up.
    common_words: int = 1 << 18

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.root_discount < 1):
            raise ValueError("a discount must lie between 0 and 1")
        if min(self.strength, self.root_strength, self.samples) <= 0:
            raise ValueError("the strengths and the number of samples must be above 0")


@dataclass(frozen=True)
class _RootState:
    """The root restaurant's customer count, table count and total word weight after a sweep."""

    customers: float
    tables: float
    weight: float


@dataclass(frozen=True)
class _ModelSetup:
    """Model configuration and corpus statistics shared by all tasks."""

    settings: Settings
    shards: Shards
    common: Broadcast[np.ndarray]
    tokens: int
    vocabulary: int

    def shard_of(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return each bigram's shard, keyed by its word if rare, its context if rare, or both."""
        fallback_key = np.where(context < 0, context, context << 32 | word)
        return self.shards.of(np.where(word < 0, word, fallback_key))

    def random(self, *seed_parts: int) -> np.random.Generator:
        """Return an RNG seeded for one step and shard, so that task retries are deterministic."""
        return np.random.default_rng([self.settings.seed, *seed_parts])


@dataclass(frozen=True)
class Model:
    """A fitted model, valid only as long as the working tables used to fit it exist."""

    setup: _ModelSetup
    pairs: BlockTable
    tables: DataFrame
    words: DataFrame
    roots: list[_RootState]


def score_corpus(
    docs: DataFrame, training: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Fit a model on ``training`` and use it to ``score`` the ``docs``."""
    with staging(docs.sparkSession) as tables:
        return materialize(score(docs, fit(training, tables, settings), tables))


def fit(
    docs: DataFrame, tables: WorkingTables, settings: Settings = Settings()
) -> Model:
    """Count the bigrams of all rows, including duplicates, and run the Gibbs sampler."""
    texts = select_texts(docs).select("text")
    setup = _build_setup(texts, settings, tables)
    shards = setup.shards
    partial_counts = shards.deliver(
        map_batches(texts, partial(_emit_bigrams, setup), BLOCK_SCHEMA)
    )
    bigrams = BlockTable(
        shards.run(partial(_count_bigrams, setup), BLOCK_SCHEMA, found=partial_counts),
        tables,
    )

    def run_light_step(
        func: Callable[[ShuffleReader], Iterator[Columns]], **inputs: DataFrame
    ) -> BlockTable:
        return BlockTable(
            shards.run(func, BLOCK_SCHEMA, _SHARDS_PER_LIGHT_TASK, **inputs), tables
        )

    words = run_light_step(_count_words, tallies=shards.deliver(bigrams["tallies"]))[
        "words"
    ]
    bigrams.discard("tallies")
    context_blocks = bigrams
    root = _RootState(0, setup.vocabulary, 0)
    table_samples, word_stats, roots = [], [words], []
    for sweep in range(settings.burn_in + settings.samples + 1):
        resample = partial(_resample_root, setup, sweep, root)
        root_blocks = run_light_step(
            resample, words=words, reports=shards.deliver(context_blocks["reports"])
        )
        context_blocks.discard("reports")
        root = _RootState(*root_blocks.totals(3))
        if sweep > settings.burn_in:
            table_samples.append(context_blocks["seating"])
            word_stats.append(root_blocks["seating"])
            roots.append(root)
        if len(roots) < settings.samples:
            resample = partial(_resample_contexts, setup, sweep + 1, root)
            weights = shards.deliver(root_blocks["weights"])
            context_blocks = run_light_step(
                resample, shared=bigrams["shared"], weights=weights
            )
        root_blocks.discard("weights")
    table_samples_df, word_stats_df = (
        reduce(DataFrame.union, dfs) for dfs in (table_samples, word_stats)
    )
    return Model(setup, bigrams, table_samples_df, word_stats_df, roots)


def score(docs: DataFrame, model: Model, tables: WorkingTables) -> DataFrame:
    """Score the full text of every row, including duplicates and rows with a null id.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    A null or empty text has only that token. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``score`` (the text's log10 probability), ``base_score``
    (the same under additively smoothed unigrams) and ``perplexity``. A model fitted on an empty
    corpus contains only the unknown word and assigns probability 1 to every text.
    """
    setup, shards = model.setup, model.setup.shards
    # Key each row by its id, or its text key if the id is null. The tag disambiguates repeated ids.
    key = F.col("text_key")
    row_key = {"doc": F.coalesce("doc_id", key), "tag": F.pmod(key, F.lit(_NUM_TAGS))}
    texts = select_texts(docs, text_key(docs)).withColumns(row_key)
    row_counts = texts.groupBy("doc_id", "doc", "tag").agg(
        F.count("*").alias("twins"), F.sum(F.octet_length("text")).alias("bytes")
    )
    row_counts = tables.save(row_counts)
    num_tasks = (
        (row_counts.agg(F.sum("bytes")).first()[0] or 0)
        / _TOKEN_BYTES
        / setup.settings.shard_tokens
    )
    doc_shards = Shards(max(math.ceil(num_tasks), 1), setup.settings.fan_out)
    scorer = _Scorer(
        setup, model.roots, _broadcast_common_word_stats(model), doc_shards
    )

    # Salt hot shards to limit skew: split their requests and replicate their model data per salt.
    token_share = (F.col("sums")[0] + 1) / (setup.tokens + shards.count)
    salt_counts = model.pairs["sums"].select(
        "shard", (token_share * num_tasks / 2 + 1).cast("int").alias("lanes")
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    block_salt = F.pmod(F.hash("block"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

    def add_salt(blocks: DataFrame, salt: Column) -> DataFrame:
        return lookup_join(blocks, salt_counts, ["shard"], shards.count).withColumn(
            "lane", salt
        )

    requests = map_batches(
        texts.select("doc", "tag", "text"),
        partial(_emit_scoring_requests, setup),
        BLOCK_SCHEMA,
    )
    shards_per_task = min(shards.count / doc_shards.count, 1)
    partial_scores = shards.run(
        scorer.score_visits,
        BLOCK_SCHEMA,
        shards_per_task,
        words=add_salt(model.words, all_salts),
        shared=add_salt(model.pairs["shared"].union(model.tables), all_salts),
        lone=add_salt(model.pairs["lone"], all_salts),
        visits=add_salt(shards.deliver(requests), block_salt),
    )
    partial_scores = BlockTable(partial_scores, tables)
    deferred_requests = shards.deliver(partial_scores["waiting"])
    deferred_scores = shards.run(
        scorer.score_waiting,
        BLOCK_SCHEMA,
        _SHARDS_PER_LIGHT_TASK * shards_per_task,
        words=add_salt(model.words, all_salts),
        waiting=add_salt(deferred_requests, block_salt),
    )
    shuffled_scores = doc_shards.deliver(partial_scores["parts"].union(deferred_scores))
    doc_scores = doc_shards.run(
        _sum_document_scores,
        _SCORE_SUMS_SCHEMA,
        _SHARDS_PER_LIGHT_TASK,
        parts=shuffled_scores,
    )
    doc_scores = doc_scores.groupBy("doc", "tag").agg(
        *(F.sum(c).alias(c) for c in doc_scores.columns[2:])
    )

    # Rows with the same id and text were summed together, so divide the totals by their count.
    row_scores = row_counts.join(doc_scores, ["doc", "tag"]).select(
        "*", F.explode(F.sequence(F.lit(1), "twins"))
    )
    return row_scores.selectExpr(
        "doc_id",
        "n_tokens div twins AS n_tokens",
        "n_known div twins AS n_known",
        f"bigint({setup.tokens}) AS train_tokens",
        "base_score / twins AS base_score",
        "score / twins AS score",
        "power(10, -score / n_tokens) AS perplexity",
    )


# Counting


def _build_setup(
    texts: DataFrame, settings: Settings, tables: WorkingTables
) -> _ModelSetup:
    counts = map_batches(texts, _count_chunk_words, "word long, count long")
    counts = tables.save(counts.groupBy("word").agg(F.sum("count").alias("count")))
    frequency_bucket = F.floor(F.log2("count"))
    histogram = counts.groupBy(frequency_bucket).agg(F.count("*"), F.sum("count"))
    num_tokens = 0
    vocab_size = 0
    min_bucket = math.inf
    for bucket, num_words, occurrences in sorted(histogram.collect(), reverse=True):
        num_tokens = num_tokens + occurrences
        vocab_size = vocab_size + num_words
        min_bucket = bucket if vocab_size <= settings.common_words else min_bucket
    common = counts.where(frequency_bucket >= min_bucket).toArrow()
    ranked = common.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()
    num_shards = max(math.ceil(num_tokens / settings.shard_tokens), settings.min_shards)
    common_broadcast = texts.sparkSession.sparkContext.broadcast(ranked)
    return _ModelSetup(
        settings,
        Shards(num_shards, settings.fan_out),
        common_broadcast,
        num_tokens,
        vocab_size,
    )


def _hash_tokens(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token in the chunk and the token count of each text."""
    hashes, counts = [], []
    # Hash in small batches that fit in the CPU cache.
    for batch in rebatch_by_bytes([chunk], MEGABYTE // 4):
        words = TokenizedTexts.of(batch["text"], LOWER_CASE)
        hashes.append(
            np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
        )
        counts.append(words.counts + 1)
    return np.concatenate(hashes), np.concatenate(counts)


def _count_chunk_words(batches: Batches) -> Iterator[Columns]:
    for chunk in rebatch_by_bytes(batches, 2 * _CHUNK_BYTES):
        yield np.unique(_hash_tokens(chunk)[0], return_counts=True)


def _encode_chunks(setup: _ModelSetup, batches: Batches) -> Iterator[tuple]:
    """Yield chunks with token codes (rank if common, negative if rare) and per-text counts."""
    common = pd.Index(setup.common.value)
    for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
        hashes, counts = _hash_tokens(chunk)
        codes = common.get_indexer(hashes)
        rare_idx = np.flatnonzero(codes < 0)
        codes[rare_idx] = hashes[rare_idx] | -1 << 63
        yield chunk, codes, counts


def _emit_bigrams(setup: _ModelSetup, batches: Batches) -> Iterator[Columns]:
    """Send each bigram to its shard, pre-aggregating bigrams of two common words."""
    for _, word, _ in _encode_chunks(setup, batches):
        context = np.roll(word, 1)
        has_rare = (context | word) < 0
        bigrams, counts = np.unique(
            (context << 32 | word)[~has_rare], return_counts=True
        )
        context = np.append(bigrams >> 32, context[has_rare])
        word = np.append(bigrams.astype(np.int32), word[has_rare])
        counts = np.append(counts, np.ones(has_rare.sum(), np.int64))
        shard_ids = setup.shard_of(context, word)
        yield setup.shards.send(
            "found", shard_ids, context=context, dish=word, customers=counts
        )


class _WordIndex:
    """Maps word codes to dense indices: common words, the given rare ``codes``, then unknown."""

    def __init__(self, setup: _ModelSetup, *codes: np.ndarray):
        self._common = len(setup.common.value)
        self._rare = pd.Index(distinct(np.concatenate([arr[arr < 0] for arr in codes])))
        self.words = np.append(np.arange(self._common), self._rare)

    def of(self, codes: np.ndarray) -> np.ndarray:
        indices = codes.copy()
        rare_idx = np.flatnonzero(codes < 0)
        offsets = self._rare.get_indexer(codes[rare_idx])
        indices[rare_idx] = np.where(
            offsets >= 0, self._common + offsets, len(self.words)
        )
        return indices


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray, min_length: int
) -> np.ndarray:
    return np.bincount(indices, values, min_length).astype(np.int64)


def _emit_word_stats(
    setup: _ModelSetup, kind: str, words: np.ndarray, **columns: np.ndarray
) -> Columns:
    """Send each word's statistics to its shard, skipping words whose values are all zero."""
    nonzero = np.flatnonzero(np.logical_or.reduce(list(columns.values())))
    stats = {name: values[nonzero] for name, values in columns.items()}
    return setup.shards.send(
        kind, setup.shards.of(words[nonzero]), word=words[nonzero], **stats
    )


def _count_bigrams(setup: _ModelSetup, inbox: ShuffleReader) -> Iterator[Columns]:
    """Count and store a shard's bigrams. Singletons (``lone``) always have exactly one table."""
    records = inbox.read("found")
    index = _WordIndex(setup, records["context"], records["dish"])
    keys = index.of(records.pop("context")) << 32 | index.of(records.pop("dish"))
    bigrams, counts = np.unique(keys, return_counts=True)
    aggregated_idx = np.flatnonzero(records["customers"] > 1)
    np.add.at(
        counts,
        np.searchsorted(bigrams, keys[aggregated_idx]),
        records["customers"][aggregated_idx] - 1,
    )

    words, context_idx, word_idx, is_singleton = (
        index.words,
        bigrams >> 32,
        bigrams.astype(np.int32),
        counts == 1,
    )
    word_counts, root_customers = (
        _sum_by_index(word_idx, values, len(words)) for values in (counts, is_singleton)
    )
    table_counts = _sum_by_index(context_idx, is_singleton, len(words))
    yield _emit_word_stats(
        setup,
        "tallies",
        words,
        count=word_counts,
        tables=table_counts,
        guests=root_customers,
    )
    yield sums(inbox.shard, counts.sum())
    yield keep(
        "lone",
        inbox.shard,
        context=words[context_idx[is_singleton]],
        dish=words[word_idx[is_singleton]],
    )
    context_idx, word_idx, counts = (
        context_idx[~is_singleton],
        word_idx[~is_singleton],
        counts[~is_singleton],
    )
    yield keep(
        "shared",
        inbox.shard,
        context=words[context_idx],
        dish=words[word_idx],
        customers=counts,
    )
    initial_table_counts = np.round(counts**setup.settings.discount)
    yield _emit_seating_stats(
        setup, inbox.shard, words, context_idx, word_idx, initial_table_counts
    )


def _count_words(inbox: ShuffleReader) -> Iterator[Columns]:
    """Store each word's count and its singleton table counts as context and as predicted word."""
    partial_counts = inbox.read("tallies")
    indices, words = pd.factorize(partial_counts.pop("word"), sort=True)
    totals = {
        name: _sum_by_index(indices, values, len(words))
        for name, values in partial_counts.items()
    }
    yield keep("words", inbox.shard, word=words, **totals)


# Sampling


def _emit_seating_stats(
    setup: _ModelSetup,
    shard: int,
    words: np.ndarray,
    context_idx: np.ndarray,
    word_idx: np.ndarray,
    bigram_tables: np.ndarray,
) -> Columns:
    """Emit each word's table count as a context (``tables``) and root customers (``guests``)."""
    table_counts, root_customers = (
        _sum_by_index(idx, bigram_tables, len(words)) for idx in (context_idx, word_idx)
    )
    sender = np.where(table_counts + root_customers > 0, shard, 0)
    return _emit_word_stats(
        setup,
        "reports",
        words,
        tables=table_counts,
        guests=root_customers,
        sender=sender,
    )


def _resample_root(
    setup: _ModelSetup, sweep: int, before: _RootState, inbox: ShuffleReader
) -> Iterator[Columns]:
    """Resample a shard's root table counts and draw the weights for resampling the contexts."""
    settings = setup.settings
    rng = setup.random(sweep, 0, inbox.shard)
    words = inbox.read("words")
    updates = inbox.read("reports")
    indices = pd.Index(words["word"]).get_indexer(updates["word"])
    table_counts, root_customers = (
        words[name] + _sum_by_index(indices, updates[name], len(words[name]))
        for name in ("tables", "guests")
    )
    discount = settings.root_discount
    uniform_prob = 1 / (setup.vocabulary + 1)
    # The root is a single restaurant, so every shard must draw the same auxiliary variable.
    root_auxiliary = setup.random(sweep, 1).gamma(
        settings.root_strength / discount + before.tables
    )
    rate = discount * uniform_prob * root_auxiliary
    root_tables = sample_table_counts(
        root_customers, np.full(len(root_customers), rate), discount, rng
    )
    backoff_mass = (settings.root_strength + discount * before.tables) * uniform_prob
    word_weights = rng.gamma(root_customers - discount * root_tables + backoff_mass)
    context_weights = rng.gamma(settings.strength / settings.discount + table_counts)

    # Pack two float32 weights into one int64 for the shuffle.
    weights = (
        np.column_stack([context_weights, word_weights])
        .astype(np.float32)
        .view(np.int64)
        .ravel()
    )
    yield setup.shards.send(
        "weights", updates["sender"], word=updates["word"], weights=weights[indices]
    )
    yield sums(
        inbox.shard,
        root_customers.sum(),
        root_tables.sum(),
        np.float32(word_weights.sum()),
    )
    sample = {
        "tables": table_counts,
        "guests": root_customers,
        "root_tables": root_tables,
    }
    yield from _emit_sample(setup, sweep, inbox.shard, sample)


def _resample_contexts(
    setup: _ModelSetup, sweep: int, root: _RootState, inbox: ShuffleReader
) -> Iterator[Columns]:
    """Resample the table counts of a shard's non-singleton bigrams."""
    bigrams = inbox.read("shared")
    weight_records = inbox.read("weights")
    index = _WordIndex(setup, weight_records["word"])
    discount = setup.settings.discount
    context_idx = index.of(bigrams["context"])
    word_idx = index.of(bigrams["dish"])
    weights = np.zeros((len(index.words), 2))
    weights[index.of(weight_records["word"])] = (
        weight_records["weights"].view(np.float32).reshape(-1, 2)
    )
    rates = discount * weights[context_idx, 0] * weights[word_idx, 1] / root.weight
    rates = np.maximum(rates, np.finfo(np.float32).tiny)
    table_counts = sample_table_counts(
        bigrams["customers"], rates, discount, setup.random(sweep, 2, inbox.shard)
    )
    yield _emit_seating_stats(
        setup, inbox.shard, index.words, context_idx, word_idx, table_counts
    )
    yield from _emit_sample(setup, sweep, inbox.shard, {"tables": table_counts})


def _emit_sample(
    setup: _ModelSetup, sweep: int, shard: int, sample: Records
) -> Iterator[Columns]:
    """After burn-in, store a sample with its index appended to each column name."""
    sample_idx = sweep - setup.settings.burn_in - 1
    if sample_idx >= 0:
        yield keep(
            "seating", shard, **{f"{name}{sample_idx}": sample[name] for name in sample}
        )


# Scoring


def _stat_names(setup: _ModelSetup) -> list[str]:
    prefixes = ("tables", "guests", "root_tables")
    sample_indices = range(setup.settings.samples)
    return ["count", *(f"{prefix}{i}" for prefix in prefixes for i in sample_indices)]


def _broadcast_common_word_stats(model: Model) -> Broadcast[Records]:
    """Broadcast the statistics of the common words, sorted by word code."""
    names = ["word", *_stat_names(model.setup)]

    def select_common_words(inbox: ShuffleReader) -> Iterator[Columns]:
        words = inbox.read("words")
        yield [words[name][words["word"] >= 0] for name in names]

    schema = ", ".join(f"{name} long" for name in names)
    stats_df = model.setup.shards.run(
        select_common_words, schema, _SHARDS_PER_LIGHT_TASK, words=model.words
    )
    stats = stats_df.toArrow().sort_by("word")
    return stats_df.sparkSession.sparkContext.broadcast(
        {n: stats[n].to_numpy() for n in names}
    )


def _emit_scoring_requests(setup: _ModelSetup, batches: Batches) -> Iterator[Columns]:
    for chunk, word, counts in _encode_chunks(setup, batches):
        context = np.roll(word, 1)
        row_key = {
            name: np.repeat(chunk[name].to_numpy(), counts) for name in ("doc", "tag")
        }
        shard_ids = setup.shard_of(context, word)
        yield setup.shards.send(
            "visits", shard_ids, context=context, dish=word, **row_key
        )


class _WordStats:
    """Statistics for the common words, a shard's rare words and the unknown word, in that order."""

    def __init__(
        self, setup: _ModelSetup, roots: list[_RootState], common: Records, own: Records
    ):
        settings = setup.settings
        uniform_prob = 1 / (setup.vocabulary + 1)
        self.places = _WordIndex(setup, own["word"])
        self._strength = settings.strength
        num_rare = np.count_nonzero(own["word"] < 0)

        def get_stat(name: str) -> np.ndarray:
            return np.concatenate([common[name], own[name][:num_rare], [0]])

        def compute_root_probs(sample_idx: int, root: _RootState) -> np.ndarray:
            root_customers = get_stat(f"guests{sample_idx}")
            root_tables = get_stat(f"root_tables{sample_idx}")
            discounted_counts = root_customers - settings.root_discount * root_tables
            backoff_mass = (
                settings.root_strength + settings.root_discount * root.tables
            ) * uniform_prob
            return (discounted_counts + backoff_mass) / (
                settings.root_strength + root.customers
            )

        self.count = get_stat("count")
        # Per sample: each word's root probability, and its backoff (new table) weight as a context.
        self.in_root = np.column_stack(
            [compute_root_probs(*args) for args in enumerate(roots)]
        )
        table_counts = np.column_stack(
            [get_stat(f"tables{i}") for i in range(len(roots))]
        )
        self._new_table = settings.strength + settings.discount * table_counts

    def scores(
        self, context: np.ndarray, discounted_counts: np.ndarray, root_probs: np.ndarray
    ) -> np.ndarray:
        """Return the log10 of each token's mean predictive probability across samples."""
        context_idx = self.places.of(context)
        backoff_mass = np.einsum(
            "ij,ij->i", self._new_table.take(context_idx, axis=0), root_probs
        )
        weights = discounted_counts + backoff_mass / root_probs.shape[1]
        return np.log10(weights / (self._strength + self.count[context_idx]))


def _load_bigram_weights(
    settings: Settings, inbox: ShuffleReader
) -> tuple[pd.Index, np.ndarray]:
    """Return a shard's bigram hashes and mean discounted counts, plus a final 0 for unseen ones."""
    repeated = inbox.read("shared")
    singletons = inbox.read("lone")
    hashes = [
        hash_keys(bigrams["context"], bigrams["dish"])
        for bigrams in (repeated, singletons)
    ]
    mean_tables = np.mean(
        [repeated[f"tables{i}"] for i in range(settings.samples)], axis=0
    )
    singleton_weights = np.full(len(singletons["dish"]), 1 - settings.discount)
    weights = np.concatenate(
        [
            repeated["customers"] - settings.discount * mean_tables,
            singleton_weights,
            [0.0],
        ]
    )
    return pd.Index(np.concatenate(hashes)), weights


@dataclass(frozen=True)
class _Scorer:
    """Scores tokens on the model shards and sends the results to document shards (``homes``)."""

    setup: _ModelSetup
    roots: list[_RootState]
    common: Broadcast[Records]
    homes: Shards

    def score_visits(self, inbox: ShuffleReader) -> Iterator[Columns]:
        """Score the tokens whose bigrams belong to this shard, and sum the scores by document.

        Bigrams of two rare words are deferred to the shard that holds their context's statistics.
        """
        setup = self.setup
        settings = self.setup.settings
        word_stats = self._lexicon(inbox)
        bigram_index, weights = _load_bigram_weights(settings, inbox)
        smoothed_total = setup.tokens + settings.smoothing * (setup.vocabulary + 1)
        base_scores = np.log10((word_stats.count + settings.smoothing) / smoothed_total)
        score_writer = ShuffleWriter(self.homes, "parts", "doc")
        deferred_writer = ShuffleWriter(setup.shards, "waiting", "context")
        for requests in inbox.stream("visits"):
            context = requests["context"]
            word_idx = word_stats.places.of(requests["dish"])
            discounted_counts = weights[
                bigram_index.get_indexer(hash_keys(context, requests["dish"]))
            ]
            root_probs = word_stats.in_root.take(word_idx, axis=0)
            scores = word_stats.scores(context, discounted_counts, root_probs)

            deferred_idx = np.flatnonzero((context & requests["dish"]) < 0)
            scores[deferred_idx] = 0.0
            yield from deferred_writer.add(
                **{
                    name: requests[name][deferred_idx]
                    for name in ("doc", "tag", "context")
                },
                **{
                    f"in_root{i}": probs[deferred_idx]
                    for i, probs in enumerate(root_probs.T)
                },
                seated=discounted_counts[deferred_idx],
            )
            starts = find_run_starts(requests["doc"], requests["tag"])
            yield from score_writer.add(
                **{name: requests[name][starts] for name in ("doc", "tag")},
                n_tokens=np.diff(starts, append=len(word_idx)),
                n_known=np.add.reduceat(np.sign(word_stats.count[word_idx]), starts),
                base_score=np.add.reduceat(base_scores[word_idx], starts),
                score=np.add.reduceat(scores, starts),
            )
        yield from (*deferred_writer.flush(), *score_writer.flush())

    def score_waiting(self, inbox: ShuffleReader) -> Iterator[Columns]:
        word_stats = self._lexicon(inbox)
        score_writer = ShuffleWriter(self.homes, "parts", "doc")
        for requests in inbox.stream("waiting"):
            root_probs = np.column_stack(
                [requests[f"in_root{i}"] for i in range(len(self.roots))]
            )
            discounted_counts = requests["seated"].view(float)
            zeros = np.zeros_like(requests["doc"])
            yield from score_writer.add(
                **{name: requests[name] for name in ("doc", "tag")},
                **dict.fromkeys(("n_tokens", "n_known", "base_score"), zeros),
                score=word_stats.scores(
                    requests["context"], discounted_counts, root_probs.view(float)
                ),
            )
        yield from score_writer.flush()

    def _lexicon(self, inbox: ShuffleReader) -> _WordStats:
        return _WordStats(
            self.setup, self.roots, self.common.value, inbox.read("words")
        )


def _sum_document_scores(inbox: ShuffleReader) -> Iterator[Columns]:
    for partial_scores in inbox.stream("parts", LARGE_BATCH_RECORDS):
        order = np.lexsort((partial_scores["tag"], partial_scores["doc"]))
        doc = partial_scores["doc"][order]
        tag = partial_scores["tag"][order]
        starts = find_run_starts(doc, tag)
        scores = (partial_scores[name].view(float) for name in ("base_score", "score"))
        metrics = partial_scores["n_tokens"], partial_scores["n_known"], *scores
        yield doc[starts], tag[starts], *(
            np.add.reduceat(arr[order], starts) for arr in metrics
        )
