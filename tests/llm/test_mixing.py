"""Tests for per-source mixing targets and the pivotal sampling used to meet them."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanhouse.llm.mixing import apply_mix, pivotal_sample, plan_mix, cycle_weights
from tests.helpers import bag
from tests.llm.corpora import (
    Doc,
    make_corpus,
    collect_docs,
    generate_edge_case_docs,
    words,
)

WEIGHT_FN = cycle_weights(3, 1, 2)


def compute_expected_targets(sizes, scale, max_copies):
    """Cap over-limit sources and redistribute the remaining budget until all are within limits."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        budget = scale * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_limit = {
            name: max_copies * sizes[name]
            for name in uncapped
            if shares[name] > max_copies * sizes[name]
        }
        if not over_limit:
            return capped | shares
        capped |= over_limit


def test_pivotal_sampling_preserves_total_and_expected_values():
    masses = [30, 500, 0, 70, 20, 999, 40]
    capacities = [100, 700, 50, 70, 200, 1000, 80]
    draws = np.array(
        [
            pivotal_sample(masses, capacities, random.Random(seed))
            for seed in range(6000)
        ]
    )
    assert (draws.sum(axis=1) == sum(masses)).all()
    assert (((draws != 0) & (draws != capacities)).sum(axis=1) <= 1).all()
    assert (abs(draws.mean(axis=0) - masses) / capacities).max() < 0.025


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark):
    docs = generate_edge_case_docs() + [
        Doc(600 + i, "word " * (1 + i), source="hot") for i in range(200)
    ]
    df = make_corpus(spark, docs)
    plan_df = plan_mix(df, WEIGHT_FN, scale=1.5, max_copies=2, fan_in=8)
    rows_by_source = defaultdict(list)
    sizes = Counter()
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for doc in docs:
        sizes[doc.source] += len(words(doc.text))

    assert bag(plan_df.select("doc_id", "size")) == bag(
        (doc.doc_id, len(words(doc.text))) for doc in docs
    )
    targets = compute_expected_targets(sizes, 1.5, 2)
    assert any(target < 2 * sizes[source] for source, target in targets.items())
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        assert all(
            abs(row.copies - row.target / row.source_size) < 1
            for row in rows
            if row.size
        )
        sampled_size = sum(row.copies * row.size for row in rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
    assert bag(
        plan_mix(make_corpus(spark, docs[::-1], 5), WEIGHT_FN, 1.5, 2, fan_in=8)
    ) == bag(plan_df)

    mix_counts = Counter(
        (doc.doc_id, len(words(doc.text)))
        for doc in collect_docs(apply_mix(df, plan_df))
    )
    assert mix_counts == Counter(
        (row.doc_id, row.size) for row in plan_df.collect() for _ in range(row.copies)
    )


def test_spreads_heavily_duplicated_rows_across_partitions(spark, tiny_slices):
    docs = [Doc(None, "the same row")] * 200 + [Doc(1, "another row")]
    df = make_corpus(spark, docs)
    mix_df = apply_mix(df, plan_mix(df, WEIGHT_FN, scale=2))
    assert bag(collect_docs(mix_df)) == bag(2 * docs)
    assert max(bag(mix_df.select(F.spark_partition_id())).values()) < 200


@pytest.mark.parametrize("docs", [[], [Doc(1, None), Doc(2, " ", source=None)]])
def test_plans_zero_copies_for_corpus_without_words(spark, docs):
    plan_df = plan_mix(make_corpus(spark, docs), WEIGHT_FN, scale=1.5)
    assert bag(plan_df.select("doc_id", "target", "copies")) == bag(
        (doc.doc_id, 0.0, 0) for doc in docs
    )
