"""Test inverted index search against a brute-force scan of every document for every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from spanhouse.llm import inverted_index
from spanhouse.llm.decontamination import drop_contaminated, find_contamination
from spanhouse.llm.inverted_index import build_index, search, lookup_posting_lists
from tests.helpers import bag, setting, table
from tests.llm.corpora import (
    Doc,
    make_corpus,
    collect_docs,
    lower,
    generate_edge_case_docs,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def compute_expected_contamination(doc, items, width, slop):
    doc_terms = terms(doc.text)
    matched_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, text in items:
        item_terms = terms(text)
        for offset in range(max(len(item_terms) - width + 1, 1) if item_terms else 0):
            window = item_terms[offset : offset + width]
            for start in (
                position for position, term in enumerate(doc_terms) if term == window[0]
            ):
                candidate_terms = iter(doc_terms[start : start + len(window) + slop])
                if doc_terms[start : start + len(window)] == window:
                    matched_positions.update(range(start, start + len(window)))
                    exact_ids.add(item_id)
                elif all(term in candidate_terms for term in window):
                    near_ids.add(item_id)
    return (
        doc.doc_id,
        len(doc_terms),
        len(matched_positions),
        sorted(exact_ids - {None}),
        sorted(near_ids - exact_ids - {None}),
    )


def assert_matches_reference(spark, docs, items, width, slop, **size_options):
    report_df = find_contamination(
        make_corpus(spark, docs),
        table(spark, BENCHMARK_SCHEMA, items),
        width,
        slop,
        **size_options
    )
    expected = [compute_expected_contamination(doc, items, width, slop) for doc in docs]
    assert sorted(map(tuple, report_df.drop("text_key").collect()), key=str) == sorted(
        expected, key=str
    )
    return expected


def test_edge_case_documents_and_benchmark_items(spark):
    docs = generate_edge_case_docs()
    excerpt = ", ".join(terms(docs[41].text)[25:70]).upper()
    items = [
        (1, excerpt),
        (1, excerpt),
        (2, "la " * 30),
        (3, None),
        (4, "?!"),
        (5, "a B"),
        (6, "x"),
    ]
    items += [(None, docs[9].text), (7, generate_text(random.Random(9), 40))]
    assert (
        sum(row[2] > 0 for row in assert_matches_reference(spark, docs, items, 10, 2))
        > 9
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_dense_matches_across_many_segments_and_blocks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(inverted_index, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    docs = [
        Doc(doc_id, " ".join(rng.choices("abcde", k=rng.randint(0, 40))))
        for doc_id in range(90)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcde", k=rng.randint(2, 7))))
        for item_id in range(25)
    ]
    expected = assert_matches_reference(
        spark, docs, items, 4, 2, segment_bytes=2000, block_bytes=900
    )
    assert any(row[3] for row in expected) and any(row[4] for row in expected)


def test_posting_lists_for_frequent_term_span_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(inverted_index, "_MAX_BROADCAST_BYTES", 0)
    docs_df = make_corpus(spark, [Doc(doc_id, "the word") for doc_id in range(60)])
    index_df = build_index(docs_df, segment_bytes=1)
    query_terms_df = table(spark, "term string", [("the",)])
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_counts = bag(
            lookup_posting_lists(index_df, query_terms_df).select(
                F.spark_partition_id()
            )
        )
    assert partition_counts.total() == 60 and max(partition_counts.values()) < 60


def test_search_on_persisted_index_returns_phrase_spans(spark, tmp_path):
    docs = [
        Doc(1, "So: the quick brown fox, the quick and brown fox. The quick"),
        Doc(2, "brown"),
    ]
    build_index(make_corpus(spark, docs, 1).orderBy("doc_id")).write.parquet(
        str(tmp_path / "index")
    )
    phrases_df = build_index(
        table(spark, "name string, text string", [("q", "The quick brown")]), "name"
    )
    matches_df = search(
        spark.read.parquet(str(tmp_path / "index")), phrases_df, window=10, slop=1
    )
    assert bag(matches_df.drop("segment", "row")) == bag(
        [(1, "q", 1, 4, True), (1, "q", 5, 9, False)]
    )


def test_drops_only_contaminated_rows(spark):
    docs = [
        Doc(1, "one two three"),
        Doc(1, "one and two"),
        Doc(None, "One, two!"),
        Doc(None, None),
    ]
    clean_df = drop_contaminated(
        make_corpus(spark, docs * 2), table(spark, BENCHMARK_SCHEMA, [(1, "one two")])
    )
    assert bag(collect_docs(clean_df)) == bag([docs[1], docs[3]] * 2)


def test_empty_tables(spark):
    assert_matches_reference(spark, [Doc(1, "a b")], [], 10, 0)
    assert_matches_reference(spark, [], [(1, "a b")], 10, 0)
