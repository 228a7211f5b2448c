"""Tests for suffix automata and substring deduplication against brute-force references."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanhouse.llm.substring_dedup import remove_duplicate_substrings
from spanhouse.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import bag
from tests.llm.corpora import Doc, make_corpus, generate_edge_case_docs, words


def without_repeats(docs, width):
    seen, results = set(), {}
    for doc in sorted(
        set(docs), key=lambda doc: (doc.doc_id is not None, doc.doc_id or 0)
    ):
        tokens, removed = words(doc.text), set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            removed.update(range(start, start + width) if window in seen else ())
            seen.add(window)
        deduplicated_text = " ".join(
            token for i, token in enumerate(tokens) if i not in removed
        )
        results[doc] = (
            doc.doc_id,
            len(tokens),
            len(removed),
            tuple(sorted(removed)),
            deduplicated_text,
        )
    return [results[doc] for doc in docs]


def assert_matches_reference(spark, docs, width, **kwargs):
    rows = remove_duplicate_substrings(
        make_corpus(spark, docs), width, **kwargs
    ).collect()
    expanded_rows = (
        (*row[:3], tuple(i for span in row.removed for i in range(*span)), row.text)
        for row in rows
    )
    assert bag(expanded_rows) == bag(without_repeats(docs, width))
    assert all(
        a.stop < b.start for row in rows for a, b in zip(row.removed, row.removed[1:])
    )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=14), min_size=1, max_size=4))
def test_matching_statistics_return_longest_previous_match_lengths(passages):
    automaton = SuffixAutomaton(enumerate(passages))
    for index, passage in enumerate(passages):
        expected = [
            max(
                stop - start
                for start in range(stop + 1)
                for previous_text in (*passages[:index], passage[: stop - 1])
                if passage[start:stop] in previous_text
            )
            for stop in range(1, len(passage) + 1)
        ]
        assert list(automaton.matching_statistics(index, passage)) == expected


def test_deduplicates_edge_case_documents(spark):
    docs = generate_edge_case_docs()
    longest_doc = max(docs, key=lambda doc: len(doc.text or ""))
    assert_matches_reference(
        spark, [*docs, Doc(900, longest_doc.text[5000:20_000])], 20
    )


@pytest.mark.parametrize(("width", "broadcast_shards"), [(7, 2), (1, 0)])
def test_removes_dense_duplicates_across_many_shards(spark, width, broadcast_shards):
    rng = random.Random(2)
    docs = [
        Doc(i, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for i in range(60)
    ]
    assert_matches_reference(
        spark, docs, width, shard_bytes=400, broadcast_shards=broadcast_shards
    )


def test_empty_corpus_returns_no_rows(spark):
    assert_matches_reference(spark, [], 20)
