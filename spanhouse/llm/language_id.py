"""Nearest-centroid language identification using TF-IDF vectors of character n-grams.

Each language has several centroids, fitted with spherical k-means, so that different registers and
spellings are not averaged together. A text is assigned the language of the centroid with the
highest cosine similarity, and is rejected if it is too far from every centroid.

The rejection threshold depends on text length. A text's n-grams are a sample from its language, and
the expected similarity for a sample of size n is about ``sqrt(n / (n + half))``, where ``half`` is
learned per centroid. A fixed threshold would reject short texts even when they are clean.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from spanhouse.errors import SpanhouseError
from spanhouse.functions.literals import create_local_df
from spanhouse.llm.arrays import find_run_starts
from spanhouse.llm.corpus import (
    repartition_if_small,
    staging,
    text_or_empty,
    select_texts,
)
from spanhouse.llm.tasks import (
    MEGABYTE,
    ROW_BYTES,
    Batches,
    Columns,
    rebatch_by_bytes,
    map_batches,
    map_groups,
    ship_package,
)
from spanhouse.operators.skew import max_broadcast_rows
from spanhouse.session import WorkingTables

UNDETERMINED = "und"

# At this limit, with four centroids per language, the broadcast model is 256 MB.
MAX_LANGUAGES = 256

MIN_FIT = 0.4

# Minimum number of distinct, similar texts to count as a language variant rather than outliers.
_MIN_SIMILAR_EXAMPLES = 5

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS

# Each task emits a row per feature it sees, so it needs this much input to amortize the cost.
_COUNT_CHUNK_BYTES = 8 * MEGABYTE

# Knuth's 32-bit multiplicative hash constant.
_HASH_MULTIPLIER = np.uint32(2654435761)

_SPACE = ord(" ")
_KMEANS_ITERATIONS = 8
_CENTROID_SCHEMA = "lang string, half double, centroid binary"
_PREDICTION_TYPE = "struct<lang: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights of the hashed n-grams, and one ``centroids`` column per entry in ``languages``."""

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    halves: np.ndarray


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_examples_per_language: int = 1000,
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

    Rows are deduplicated by label and text. Document frequencies are computed over all distinct
    texts, and centroids are fitted to a hash-based sample of up to ``max_examples_per_language``.
    With no usable rows, the model has no languages and classifies every text as undetermined.

    Sampling can miss a rare script, so all rows are then classified and additional centroids are
    fitted to the rejected ones. This repeats until no new centroids are found.
    """
    training_df = select_texts(docs, docs["lang"].cast("string").alias("lang")).filter(
        F.col("lang").isNotNull()
    )
    training_df = training_df.select("lang", F.make_valid_utf8("text").alias("text"))
    with staging(docs.sparkSession) as tables:
        idf, lang_counts = _compute_idf(_deduplicate(training_df, tables))

        def fit(
            rows: DataFrame, lang_counts: dict[str, int], rejected: bool
        ) -> list[Row]:
            cluster_fn = partial(
                _fit_centroids,
                idf=idf,
                clusters=centroids_per_language,
                rejected=rejected,
            )
            examples = _sample_examples(rows, lang_counts, max_examples_per_language)
            return map_groups(
                examples, ["lang"], cluster_fn, _CENTROID_SCHEMA
            ).collect()

        centroids = new_centroids = fit(training_df, lang_counts, rejected=False)
        while new_centroids:
            training_df = tables.save(
                _find_rejected_prose(training_df, _model(idf, new_centroids)).distinct()
            )
            lang_counts = dict(training_df.groupBy("lang").count().collect())
            new_centroids = (
                fit(training_df, lang_counts, rejected=True) if lang_counts else []
            )
            centroids = centroids + new_centroids
    return _model(idf, centroids)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_fit: float = MIN_FIT
) -> DataFrame:
    """Return each row's ``doc_id``, predicted ``lang``, ``score`` and ``rejected`` flag.

    ``lang`` is the nearest centroid's language, with ties broken by name, and ``score`` is the
    cosine similarity. A text is rejected if its similarity to every centroid is below ``min_fit``
    times the value expected for its length. Null texts and texts without letters are undetermined,
    score 0 and are rejected. Predictions depend only on the full text, so duplicate rows get the
    same result, and null ids are passed through.
    """
    prediction = _predict_language(docs.sparkSession, model, min_fit, F.col("text"))
    return (
        select_texts(docs)
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_fit: float = MIN_FIT
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, preserving all columns."""
    prediction = _predict_language(
        docs.sparkSession, model, min_fit, text_or_empty(docs)
    )
    return repartition_if_small(docs).filter(~prediction["rejected"])


@dataclass(frozen=True)
class _TfidfVector:
    """A text's sparse, L2-normalized TF-IDF vector and its total n-gram count."""

    features: np.ndarray
    weights: np.ndarray
    grams: int

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return self.weights @ centroids.take(self.features, axis=0)


@dataclass(frozen=True)
class _Example(_TfidfVector):
    repetitive: bool


def _is_repetitive(text: str) -> bool:
    """Return whether the text compresses to under one bit per character, which prose does not."""
    return 8 * len(zlib.compress(text.encode())) < len(text)


@cache
def _normalize_code_point(point: int) -> int:
    """Lowercase letters, keep combining marks, and map everything else to a space."""
    character = chr(point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts per text in CSR form: (row bounds, feature indices, counts)."""
    padded = [f" {text} " if any(map(str.isalpha, text)) else "" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup_table[unique_code_points] = list(
        map(_normalize_code_point, unique_code_points.tolist())
    )
    chars = lookup_table[code_points]
    row_start_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    row_keys = np.repeat(row_start_keys[:-1], list(map(len, padded)))

    keep_mask = chars != _SPACE
    keep_mask[1:] |= keep_mask[:-1] | (row_keys[1:] != row_keys[:-1])
    keep_mask[:1] = True
    chars = chars[keep_mask]
    row_keys = row_keys[keep_mask]
    hashes = chars * _HASH_MULTIPLIER
    keys = [(row_keys | hashes >> 32 - _FEATURE_BITS)[chars != _SPACE]]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15)[:-1] + chars[offset:]) * _HASH_MULTIPLIER
        keys.append(
            (row_keys[offset:] | hashes >> 32 - _FEATURE_BITS)[
                row_keys[offset:] == row_keys[:-offset]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(keys)
    unique_keys = keys[run_starts]
    return (
        np.searchsorted(unique_keys, row_start_keys),
        unique_keys % _NUM_FEATURES,
        np.diff(run_starts, append=len(keys)),
    )


def _vectorize(texts: pa.Array, idf: np.ndarray) -> Iterator[_TfidfVector | None]:
    """Yield each text's TF-IDF vector, or None if it has no letters."""
    for batch in rebatch_by_bytes([pa.record_batch([texts], ["text"])], MEGABYTE // 4):
        bounds, features, counts = _count_ngrams(batch["text"].to_pylist())
        weights = counts.astype(np.float32) * idf[features]
        for start, stop in pairwise(bounds.tolist()):
            tfidf = weights[start:stop]
            num_ngrams = int(counts[start:stop].sum())
            yield (
                _TfidfVector(
                    features[start:stop], tfidf / np.sqrt(tfidf @ tfidf), num_ngrams
                )
                if num_ngrams
                else None
            )


def _deduplicate(rows: DataFrame, tables: WorkingTables) -> DataFrame:
    """Deduplicate rows, shuffling only the duplicates if their hashes fit in a broadcast.

    That subset may be small after deduplication, so it is repartitioned according to its size.
    """
    key = F.xxhash64("lang", "text")
    row_bytes = F.max(F.octet_length("text")).cast("long") + ROW_BYTES
    key_counts = rows.groupBy(key.alias("key")).agg(
        F.count("*").alias("copies"), row_bytes.alias("size")
    )
    duplicate_keys = tables.save(
        key_counts.filter(F.col("copies") > 1).select("key", "size")
    )
    num_duplicate_keys, total_bytes = duplicate_keys.agg(
        F.count("*"), F.sum("size")
    ).first()
    if not num_duplicate_keys:
        return rows
    if num_duplicate_keys > max_broadcast_rows(rows.sparkSession):
        return rows.distinct()
    unique_df, duplicates_df = (
        rows.join(F.broadcast(duplicate_keys), key == F.col("key"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(
        duplicates_df.distinct().repartition(
            math.ceil(total_bytes / _COUNT_CHUNK_BYTES)
        )
    )


def _compute_idf(rows: DataFrame) -> tuple[np.ndarray, dict[str, int]]:
    """Return the IDF weights and the per-language count of texts that contain a letter."""
    partial_counts = map_batches(
        rows, _count_document_frequencies, "lang string, feature int, docs long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .sum("docs")
        .limit(_NUM_FEATURES + MAX_LANGUAGES + 1)
    )
    frequencies = np.zeros(_NUM_FEATURES)
    lang_counts = {}
    for lang, feature, count in totals.collect():
        if lang is None:
            frequencies[feature] = count
        else:
            lang_counts[lang] = count
    if len(lang_counts) > MAX_LANGUAGES:
        raise SpanhouseError(f"lang has more than {MAX_LANGUAGES} values")
    idf = (np.log((1 + sum(lang_counts.values())) / (1 + frequencies)) + 1).astype(
        np.float32
    )
    return idf, lang_counts


def _count_document_frequencies(batches: Batches) -> Iterator[Columns]:
    """Count a partition's texts per feature and per language, skipping texts without letters."""
    frequencies = np.zeros(_NUM_FEATURES, np.int64)
    for batch in rebatch_by_bytes(batches, MEGABYTE // 4):
        bounds, features, _ = _count_ngrams(batch["text"].to_pylist())
        frequencies += np.bincount(features, minlength=_NUM_FEATURES)
        languages, counts = (
            batch["lang"].filter(np.diff(bounds) > 0).value_counts().flatten()
        )
        yield languages, pa.nulls(len(languages)), counts
    seen_features = np.flatnonzero(frequencies)
    yield pa.nulls(len(seen_features)), seen_features, frequencies[seen_features]


def _sample_examples(
    rows: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts per language, downsampling before the shuffle."""
    hash_range = 1 << 62
    thresholds = [
        (lang, min(2 * max_examples * hash_range // count, hash_range))
        for lang, count in lang_counts.items()
    ]
    sample_df = rows.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(hash_range)))
    thresholds = create_local_df(
        rows.sparkSession, thresholds, "lang string, below long"
    )
    sample_df = sample_df.join(F.broadcast(thresholds), "lang")
    sample_df = sample_df.filter(
        (F.col("draw") < F.col("below")) & F.col("text").rlike(r"\p{L}")
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sample_df.select("lang", rank.alias("rank"), "text").filter(
        F.col("rank") <= max_examples
    )


def _model(idf: np.ndarray, found: list[Row]) -> LanguageModel:
    found = sorted(found)
    centroids = np.frombuffer(b"".join(row["centroid"] for row in found), np.float32)
    return LanguageModel(
        idf,
        tuple(row["lang"] for row in found),
        np.ascontiguousarray(centroids.reshape(-1, _NUM_FEATURES).T),
        np.array([row["half"] for row in found]),
    )


def _find_rejected_prose(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that ``model`` rejects, excluding texts that are repetitive or lack letters."""
    broadcast_model: Broadcast[LanguageModel] = (
        rows.sparkSession.sparkContext.broadcast(model)
    )

    def select_rejected(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches):
            is_rejected_prose = [
                vector is not None
                and _classify_vector(vector, broadcast_model.value, MIN_FIT)[2]
                and not _is_repetitive(batch["text"][row].as_py())
                for row, vector in enumerate(
                    _vectorize(batch["text"], broadcast_model.value.idf)
                )
            ]
            yield batch.filter(is_rejected_prose).columns

    return map_batches(rows, select_rejected, "lang string, text string")


def _fit_centroids(
    examples: pa.RecordBatch, idf: np.ndarray, clusters: int, rejected: bool
) -> Iterator[Columns]:
    """Run spherical k-means on one language's examples, with farthest-first initialization.

    Previously ``rejected`` examples are not representative of their language: one or two outliers
    may make up a large share of them, and no existing centroid is close to their mean.
    """
    texts = examples.sort_by("rank")["text"]
    vectors = [
        _Example(
            vector.features, vector.weights, vector.grams, _is_repetitive(text.as_py())
        )
        for vector, text in zip(_vectorize(texts, idf), texts)
        if vector
    ]
    if not vectors:
        return
    if rejected:
        select_members = partial(
            _select_centroid_members, many=math.inf, usual=np.zeros_like(idf)
        )
    else:
        select_members = partial(
            _select_centroid_members,
            many=len(vectors) / (4 * clusters),
            usual=_compute_centroid(vectors),
        )
    groups = [[seed] for seed in _select_seeds(vectors, clusters, select_members)]
    for _ in range(_KMEANS_ITERATIONS):
        if not groups:
            break
        centroids = np.column_stack([_compute_centroid(group) for group in groups])
        groups = [[] for _ in groups]
        for vector in vectors:
            groups[vector.cosines(centroids).argmax()].append(vector)
        groups = list(filter(None, map(select_members, groups)))
    for group in groups:
        centroid = _compute_centroid(group)
        half_saturation = np.median(
            [vector.grams * (vector.cosines(centroid) ** -2 - 1) for vector in group]
        )
        yield examples["lang"][:1], [max(float(half_saturation), 0.0)], [
            centroid.tobytes()
        ]


def _select_seeds(
    vectors: list[_Example],
    count: int,
    members: Callable[[list[_Example]], list[_Example]],
) -> list[_Example]:
    """Select up to ``count`` seeds farthest-first, skipping any that cannot form a valid cluster."""
    seeds = []
    candidates = list(range(len(vectors)))
    max_cosines = np.full(len(vectors), -1.0)
    while candidates and len(seeds) < count:
        seed = vectors[candidates.pop(max_cosines[candidates].argmin())]
        centroid = _compute_centroid([seed])
        cosines = np.array([vector.cosines(centroid) for vector in vectors])
        if members(list(compress(vectors, cosines > max_cosines))):
            seeds.append(seed)
            max_cosines = np.maximum(max_cosines, cosines)
    return seeds


def _select_centroid_members(
    group: list[_Example], many: float, usual: np.ndarray
) -> list[_Example]:
    """Return the examples that define a cluster's centroid, or an empty list to drop the cluster.

    A small cluster is kept if its texts differ from the language's mean vector (``usual``), are not
    repetitive, and are mutually similar: each one's cosine similarities to the others sum to at
    least 1. Any other cluster needs at least ``many`` texts. Otherwise noise could get its own
    centroid, and all similar noise would be classified as that language.
    """
    non_repetitive = [example for example in group if not example.repetitive]
    total = _sum_vectors(non_repetitive)
    # Subtract the mean to remove the baseline similarity caused by hash collisions.
    total -= total.mean()
    similar = [example for example in non_repetitive if example.cosines(total) - 1 >= 1]
    if len(similar) < many and (
        len(similar) < _MIN_SIMILAR_EXAMPLES
        or _compute_centroid(similar) @ usual >= MIN_FIT
    ):
        similar = []
    return group if len(group) - len(similar) >= many else similar


def _sum_vectors(vectors: list[_Example]) -> np.ndarray:
    total = np.zeros(_NUM_FEATURES, np.float32)
    for vector in vectors:
        total[vector.features] += vector.weights
    return total


def _compute_centroid(vectors: list[_Example]) -> np.ndarray:
    total = _sum_vectors(vectors)
    return total / np.linalg.norm(total)


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_fit: float, text: Column
) -> Column:
    ship_package(spark)
    broadcast_model: Broadcast[LanguageModel] = spark.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION_TYPE)
    def nearest_centroid(texts: pa.Array) -> pa.Array:
        predictions = [
            _classify_vector(vector, broadcast_model.value, min_fit)
            for vector in _vectorize(texts, broadcast_model.value.idf)
        ]
        fields = {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        return pa.array(predictions, pa.struct(fields))

    return nearest_centroid(F.make_valid_utf8(text))


def _classify_vector(
    vector: _TfidfVector | None, model: LanguageModel, min_fit: float
) -> tuple[str, float, bool]:
    if vector is None or not model.languages:
        return UNDETERMINED, 0.0, True
    cosines = vector.cosines(model.centroids)
    best_index = cosines.argmax()
    score = min(float(cosines[best_index]), 1.0)
    # Check every centroid: one fitted to near-duplicates expects a similarity close to 1, and must
    # not cause a rejection when another centroid accepts the text.
    expected = np.sqrt(vector.grams / (vector.grams + model.halves))
    return (
        model.languages[best_index],
        score,
        bool((cosines < min_fit * expected).all()),
    )
