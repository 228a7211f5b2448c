"""Build a training mix from a raw corpus: filter by language, deduplicate, decontaminate and mix.

Each stage takes a session, the previous stage's output, and the directory containing
``documents.parquet`` and ``benchmark.parquet``. It preserves the input columns, regardless of
their names. Text is never truncated, null text is treated as empty, null and duplicate ids are
allowed, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanhouse.llm.corpus import text_buffers
from spanhouse.llm.decontamination import drop_contaminated
from spanhouse.llm.exact_dedup import drop_exact_duplicates
from spanhouse.llm.jobs import BENCHMARK_WINDOW, MIX_PARAMS, SIMHASH_PARAMS, read
from spanhouse.llm.language_id import drop_unidentified, fit_languages
from spanhouse.llm.mixing import apply_mix, plan_mix
from spanhouse.llm.simhash import drop_near_copies
from spanhouse.session import new_scratch_path, working_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labeled in ``lang``.

    Unlabeled rows are classified like any other. If no row is labeled, no language is known.
    """
    with text_buffers(spark):
        return drop_unidentified(docs, fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id even if rows are identical."""
    with text_buffers(spark):
        return drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row with the smallest id from each cluster of SimHash near-duplicates."""
    with text_buffers(spark):
        return drop_near_copies(docs, **SIMHASH_PARAMS)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    with text_buffers(spark):
        return drop_contaminated(
            docs, read(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
        )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row at most twice. Null counts as a source."""
    with text_buffers(spark):
        return apply_mix(docs, plan_mix(docs, **MIX_PARAMS))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the mix, read back from ``output``.

    Each stage's output is materialized in the shared directory for the next stage to read, so
    losing an executor recomputes at most one stage. Only the final mix is retained, by default
    also in the shared directory.
    """
    docs = read(spark, sf_dir, "documents")
    output = output or new_scratch_path(spark, "mix")
    *filter_stages, (_, final_stage) = STAGES
    with text_buffers(spark), working_tables(spark) as tables:
        for _, stage in filter_stages:
            docs = tables.save(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)
