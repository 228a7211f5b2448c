"""Tests for SimHash, BK-trees and near-duplicate clusters against brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from spanhouse.llm.bk_tree import BKTree
from spanhouse.llm.components import connected_components
from spanhouse.llm.corpus import staging
from spanhouse.llm.simhash import (
    drop_near_copies,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.helpers import bag, table
from tests.llm.corpora import (
    Doc,
    make_corpus,
    collect_docs,
    lower,
    generate_edge_case_docs,
    generate_text,
    words,
)

MASK_64_BITS = (1 << 64) - 1


def hamming_distance(left, right):
    return ((left ^ right) & MASK_64_BITS).bit_count()


def to_signed_int64(bits):
    return (bits & MASK_64_BITS) - ((bits & 1 << 63) << 1)


def fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def group_by_distance(values, radius):
    clusters = {value: {value} for value in values}
    for left, right in combinations(clusters, 2):
        if (
            hamming_distance(left, right) <= radius
            and clusters[left] is not clusters[right]
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


@settings(deadline=None)
@given(
    st.lists(st.integers(-300, 300), min_size=1, max_size=80, unique=True),
    st.integers(0, 4),
)
def test_bk_tree_search_matches_brute_force(values, radius):
    queries = [*values[::2], 1023, -1 << 63]
    matches = BKTree.of(np.array(values)).within(np.array(queries), radius)
    assert sorted(zip(*matches)) == sorted(
        (query, value)
        for query in queries
        for value in values
        if hamming_distance(query, value) <= radius
    )


def test_splitting_oversized_buckets_preserves_components(spark, tiny_slices):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    values = {to_signed_int64(rng.getrandbits(64)) for _ in range(100)}
    values |= {
        to_signed_int64(centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), 4)))
        for _ in range(250)
    }
    with staging(spark) as tables:
        fingerprints_df = table(
            spark, "fingerprint long", [(value,) for value in values]
        )
        roots = dict(
            connected_components(
                find_near_duplicate_edges(fingerprints_df, 2, 8, tables), tables
            ).collect()
        )
    clusters = group_by_distance(values, 2)
    assert roots == {
        value: min(cluster)
        for value, cluster in clusters.items()
        if value != min(cluster)
    }
    assert 3 < len(set(roots.values())) < len(roots)


def test_long_path_forms_single_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    with staging(spark) as tables:
        edges_df = table(spark, "a long, b long", zip(nodes, nodes[1:]))
        assert bag(connected_components(edges_df, tables, 64)) == bag(
            (node, 0) for node in range(1, 300)
        )


@pytest.fixture(scope="module")
def docs():
    text = generate_text(random.Random(5), 3000)
    return generate_edge_case_docs() + [
        Doc(700 + i, f"{text} {'tail ' * i}") for i in range(6)
    ]


def iter_min_cluster_ids(docs):
    fingerprints = [fingerprint(doc.text) for doc in docs]
    clusters = group_by_distance(fingerprints, 2)
    assert any(len(cluster) > 1 for cluster in clusters.values())
    for doc, doc_hash in zip(docs, fingerprints):
        ids = {
            other.doc_id
            for other, other_hash in zip(docs, fingerprints)
            if other_hash in clusters[doc_hash]
        }
        yield doc, doc_hash, min(ids - {None}, default=None)


def test_clusters_match_brute_force(spark, docs):
    result_df = find_near_duplicates(make_corpus(spark, docs)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert bag(result_df) == bag(
        (doc.doc_id, *rest) for doc, *rest in iter_min_cluster_ids(docs)
    )


def test_keeps_one_row_per_cluster(spark, docs):
    expected = {
        doc for doc, _, min_id in iter_min_cluster_ids(docs) if doc.doc_id == min_id
    }
    assert bag(collect_docs(drop_near_copies(make_corpus(spark, docs)))) == bag(
        expected
    )


def test_empty_corpus_has_no_clusters(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []
