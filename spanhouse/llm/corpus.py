"""Helpers for selecting corpus text, staging intermediate tables and filtering documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.llm.tasks import MEGABYTE
from spanhouse.operators.skew import max_broadcast_rows
from spanhouse.session import WorkingTables, materialize, working_tables

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Below this many bytes per core, an input has too few row groups to keep every core busy.
_BYTES_PER_CORE = 4 * MEGABYTE

# Buffer sizes for reads, Arrow transfers to Python and writes. These do not affect results.
_TEXT_BUFFER_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 256,
    "spark.sql.execution.arrow.maxBytesPerBatch": MEGABYTE,
    "parquet.page.size": MEGABYTE // 4,
    "parquet.block.size": 8 * MEGABYTE,
}


def text_or_empty(docs: DataFrame, name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(docs[name].cast("string"), F.lit(""))


def text_key(docs: DataFrame) -> Column:
    """Return a text hash that distinguishes rows with duplicate or null ids."""
    return F.xxhash64(text_or_empty(docs)).alias("text_key")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, any ``extra_cols``, and a non-null ``text``."""
    doc_id = docs["doc_id"].cast("long").alias("doc_id")
    return repartition_if_small(
        docs.select(doc_id, *extra_cols, text_or_empty(docs).alias("text"))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Tiny and large inputs are left unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return (
        df.repartition(cores) if MEGABYTE < size_bytes < cores * _BYTES_PER_CORE else df
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[WorkingTables]:
    """Provide a temporary staging area in the shared folder for an operator's intermediate tables.

    Each step writes a table that survives executor loss, so within this context Spark is configured
    to clean up a step's shuffle files as soon as it finishes.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with working_tables(spark) as tables:
            yield tables
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def text_buffers(spark: SparkSession) -> Iterator[None]:
    """Temporarily size Spark's buffers for full documents, preserving existing session settings.

    By default, buffers hold thousands of rows regardless of row size. The JVM and its Python
    workers retain much of that memory, so usage accumulates over the steps of a long job.
    """
    unset_keys = [key for key in _TEXT_BUFFER_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _TEXT_BUFFER_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def document_join_condition(docs: DataFrame, metadata: DataFrame) -> Column:
    """Build the condition to join documents to metadata on null-safe ``doc_id`` and text key."""
    return docs["doc_id"].eqNullSafe(metadata["doc_id"]) & (
        text_key(docs) == metadata["text_key"]
    )


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint if ``num_rows`` is within the limit. Assumes a few numeric columns."""
    return F.broadcast(df) if num_rows <= max_broadcast_rows(df.sparkSession) else df


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged ``kept`` in ``decisions`` (one decision per row).

    Rows with the same id and text are indistinguishable. If only some of them are flagged, exactly
    one is retained.
    """
    keep_flags = decisions.groupBy(F.col("doc_id").alias("doc_id"), "text_key").agg(
        F.bool_or("kept").alias("some"), F.bool_and("kept").alias("all")
    )
    drop_keys = materialize(keep_flags.filter(~F.col("all")))
    num_keys, num_partially_kept = drop_keys.agg(
        F.count("*"), F.count_if("some")
    ).first()
    drop_keys = broadcast_if_small(drop_keys, num_keys)
    kept_docs = docs.join(
        drop_keys, document_join_condition(docs, drop_keys), "left_anti"
    )
    if not num_partially_kept:
        return kept_docs
    duplicates = docs.join(
        drop_keys,
        document_join_condition(docs, drop_keys) & drop_keys["some"],
        "left_semi",
    )
    keyed_rows = duplicates.select(
        duplicates["doc_id"], text_key(duplicates), F.struct("*").alias("row")
    )
    return kept_docs.union(
        keyed_rows.dropDuplicates(["doc_id", "text_key"]).select("row.*")
    )
