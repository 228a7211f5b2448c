"""Corpus jobs, each applying one operator to a full table with production settings.

A job takes a Spark session and a directory containing ``documents.parquet`` (doc_id, text, lang,
source), ``pages.parquet`` (page_id, url, html) and ``benchmark.parquet`` (item_id, text). Jobs
report on every row and output digests instead of long texts and lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.llm.decontamination import find_contamination
from spanhouse.llm.exact_dedup import find_exact_duplicates
from spanhouse.llm.extraction import extract_main_text, fit_extractor
from spanhouse.llm.language_id import fit_languages, identify_languages
from spanhouse.llm.language_model import score_corpus
from spanhouse.llm.mixing import plan_mix, cycle_weights
from spanhouse.llm.page_layouts import generate_synthetic_pages
from spanhouse.llm.personal_data import KINDS, find_personal_data
from spanhouse.llm.simhash import find_near_duplicates
from spanhouse.llm.substring_dedup import remove_duplicate_substrings
from spanhouse.llm.token_counts import count_tokens

BENCHMARK_WINDOW = 10
SIMHASH_PARAMS = {"shingle": 3, "radius": 2}
MIX_PARAMS = {"weigh": cycle_weights(3, 1, 2), "scale": 1.5, "max_copies": 2}
MIN_REPEAT_WORDS = 20
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(10, 0)
    scores = score_corpus(docs, training=docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_extractor(generate_synthetic_pages(pages)))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    lang_pred = F.col("lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), lang_pred, "score", "rejected"
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read(spark, data_dir, "documents")
    items = read(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return find_contamination(docs, items, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix 1.5x the corpus size."""
    plan = plan_mix(read(spark, data_dir, "documents"), **MIX_PARAMS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by kind, and list all spans, obfuscated or not."""
    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return F.size(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def report_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates is retained."""
    return find_exact_duplicates(read(spark, data_dir, "documents")).drop("text_key")


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing passages seen earlier in the corpus."""
    deduplicated_df = remove_duplicate_substrings(
        read(spark, data_dir, "documents"), MIN_REPEAT_WORDS
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def report_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = find_near_duplicates(
        read(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def report_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    counts = count_tokens(read(spark, data_dir, "documents"), TOKENIZER_FILE)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)
