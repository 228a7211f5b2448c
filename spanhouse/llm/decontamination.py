"""Detect benchmark contamination in training documents using a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanhouse.llm.corpus import filter_kept_rows, staging
from spanhouse.llm.inverted_index import build_index, indexed_documents, search
from spanhouse.llm.tasks import MEGABYTE
from spanhouse.session import materialize


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 2,
    segment_bytes: int = 8 * MEGABYTE,
    block_bytes: int = MEGABYTE,
) -> DataFrame:
    """Index ``docs`` and report their overlap with benchmark ``items`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. The
    result has one row per row of ``docs``, including duplicates and rows with a null id:

    - ``doc_id``, ``text_key`` and ``n_words``; null text has no words, in either table.
    - ``n_hit``: the number of words covered by an exact match of any window.
    - ``items``: the sorted, distinct ids of the items with an exact match. An item with a null id
      counts towards ``n_hit`` but is not listed.
    - ``near_items``: the other items with a window that matches with up to ``slop`` inserted words.

    A task searches ``segment_bytes`` of documents for ``block_bytes`` of items; a longer text is
    never split. To check one corpus against many benchmarks, persist the output of ``build_index``
    and call ``search`` directly.
    """
    with staging(docs.sparkSession) as tables:
        doc_index = tables.save(build_index(docs, "doc_id", segment_bytes))
        item_index = tables.save(build_index(items, "item_id", block_bytes))
        matches = search(doc_index, item_index, window, slop)
        is_exact = F.col("exact")
        doc_matches = matches.groupBy("segment", "row").agg(
            _count_covered_positions(
                F.collect_set(F.when(is_exact, F.struct("start", "stop")))
            ).alias("n_hit"),
            F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "items"
            ),
            F.sort_array(F.collect_set("item_id")).alias("all_items"),
        )
        report = indexed_documents(doc_index).join(
            doc_matches, ["segment", "row"], "left"
        )
        return materialize(
            report.select(
                "doc_id",
                "text_key",
                "n_words",
                F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", F.array()).alias("items"),
                F.coalesce(F.array_except("all_items", "items"), F.array()).alias(
                    "near_items"
                ),
            )
        )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Drop documents containing an exact match of any item's window, preserving all columns."""
    report = find_contamination(docs, items, window, slop=0)
    return filter_kept_rows(docs, report.withColumn("kept", F.col("n_hit") == 0))


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of half-open spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reach"], span["stop"])
        total = acc["total"] + max_stop - F.greatest(acc["reach"], span["start"])
        return F.struct(total.alias("total"), max_stop.alias("reach"))

    initial = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(F.sort_array(spans), initial, add_span)["total"]
