"""Test Grace hash deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest

from spanhouse.llm import exact_dedup
from spanhouse.llm.exact_dedup import (
    TextHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import bag
from tests.llm.corpora import make_corpus, collect_docs, generate_edge_case_docs


def group_by_text(docs):
    """Group documents by text, with the row to retain first in each group."""
    groups = defaultdict(list)
    for doc in sorted(docs, key=lambda doc: (doc.doc_id is None, -(doc.doc_id or 0))):
        groups[doc.text or ""].append(doc)
    return groups


@pytest.mark.parametrize(("bucket_bytes", "recurses"), [(1 << 25, False), (1500, True)])
def test_duplicate_report_matches_reference(spark, monkeypatch, bucket_bytes, recurses):
    recursion_levels = []
    original_judge = exact_dedup._judge
    monkeypatch.setattr(
        exact_dedup,
        "_judge",
        lambda *args: recursion_levels.append(args[1]) or original_judge(*args),
    )
    docs = generate_edge_case_docs()
    result_df = find_exact_duplicates(make_corpus(spark, docs), bucket_bytes).drop(
        "text_key"
    )
    assert bag(result_df) == bag(
        (
            doc.doc_id,
            group[0].doc_id,
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in group_by_text(docs).items()
        for rank, doc in enumerate(group)
    )
    assert (max(recursion_levels) > 0) == recurses


def test_keeps_one_row_per_text_including_identical_rows(spark):
    docs = generate_edge_case_docs()
    deduplicated_docs = collect_docs(drop_exact_duplicates(make_corpus(spark, docs)))
    assert bag(deduplicated_docs) == bag(
        group[0] for group in group_by_text(docs).values()
    )


def test_hash_table_handles_collisions():
    hash_table = TextHashTable(hash_text=lambda text: 7)
    for record_id in range(120):
        hash_table.add(record_id, record_id, 0, 1, b"same start %d" % (record_id % 40))
    assert [(group.copies, group.best()) for group in hash_table.groups] == [
        (3, (last_id, last_id)) for last_id in range(80, 120)
    ]
    assert b"same start 39" in hash_table and b"same start 40" not in hash_table


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).collect() == []
