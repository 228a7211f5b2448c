"""Tests for the Pitman-Yor model against exact distributions and a sequential Gibbs sampler."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spanhouse.llm.language_model import Settings, score_corpus
from spanhouse.llm.seating import MAX_TABULATED_CUSTOMERS, sample_table_counts
from tests.helpers import bag
from tests.llm.corpora import Doc, make_corpus, lower, generate_edge_case_docs, words

END_TOKEN = " "


def tokens(text):
    return [*words(lower(text)), END_TOKEN]


def compute_table_count_distribution(customers, rate, discount):
    """Compute the exact Chinese restaurant process table-count distribution using log weights."""
    log_weights = np.array([0.0])
    for num_seated in range(1, customers):
        log_existing = log_weights + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_existing, -np.inf),
            np.append(-np.inf, log_weights + math.log(rate)),
        )
    weights = np.exp(log_weights - log_weights.max())
    return weights / weights.sum()


@pytest.mark.parametrize(
    "customers", [1, 2, 7, MAX_TABULATED_CUSTOMERS, MAX_TABULATED_CUSTOMERS + 1, 3000]
)
@pytest.mark.parametrize("rate", [0.01, 2.0, 60.0, 5000.0])
@pytest.mark.parametrize("discount", [0.5, 0.85])
def test_sampled_table_counts_match_exact_distribution(customers, rate, discount):
    pmf = compute_table_count_distribution(customers, rate, discount)
    table_counts = np.arange(1, customers + 1)
    samples = sample_table_counts(
        np.full(4000, customers),
        np.full(4000, rate),
        discount,
        np.random.default_rng(0),
    )
    mean = pmf @ table_counts
    std = math.sqrt(pmf @ (table_counts - mean) ** 2)
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.15 * std + 0.01)
    assert samples.std() == pytest.approx(std, rel=0.15, abs=0.03)


class Restaurant:
    """Reference Chinese restaurant process that tracks each table's size explicitly."""

    def __init__(self, discount, strength, parent, rng):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.rng = rng
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def opening(self, token):
        parent_prob = (
            self.parent.chance(token)
            if isinstance(self.parent, Restaurant)
            else self.parent
        )
        return (self.strength + self.discount * self.tables) * parent_prob

    def chance(self, token):
        discounted_count = sum(self.sizes[token]) - self.discount * len(
            self.sizes[token]
        )
        return (discounted_count + self.opening(token)) / (
            self.strength + self.customers
        )

    def seat(self, token):
        sizes = self.sizes[token]
        weights = [*(size - self.discount for size in sizes), self.opening(token)]
        (table_index,) = self.rng.choices(range(len(weights)), weights)
        if table_index == len(sizes):
            sizes.append(0)
            self.tables += 1
            if isinstance(self.parent, Restaurant):
                self.parent.seat(token)
        sizes[table_index] += 1
        self.customers += 1

    def unseat(self, token):
        sizes = self.sizes[token]
        (table_index,) = self.rng.choices(range(len(sizes)), sizes)
        sizes[table_index] -= 1
        self.customers -= 1
        if not sizes[table_index]:
            del sizes[table_index]
            self.tables -= 1
            if isinstance(self.parent, Restaurant):
                self.parent.unseat(token)


def compute_sequential_scores(training, held_out, settings):
    def get_bigrams(doc):
        return list(zip([END_TOKEN, *tokens(doc.text)], tokens(doc.text)))

    rng = random.Random(0)
    bigrams = [bigram for doc in training for bigram in get_bigrams(doc)]
    uniform_prob = 1 / (len({token for _, token in bigrams}) + 1)
    root = Restaurant(settings.root_discount, settings.root_strength, uniform_prob, rng)
    contexts = defaultdict(
        lambda: Restaurant(settings.discount, settings.strength, root, rng)
    )
    probs = defaultdict(list)
    for sweep in range(12):
        for context, token in bigrams:
            if sweep:
                contexts[context].unseat(token)
            contexts[context].seat(token)
        for doc in held_out if sweep >= 6 else ():
            probs[doc].append(
                [contexts[context].chance(token) for context, token in get_bigrams(doc)]
            )
    return [np.log10(np.mean(probs[doc], axis=0)).sum() for doc in held_out]


def generate_markov_text(rng, length):
    """Generate synthetic text in which each word strongly predicts the next."""
    states = [rng.randrange(40)]
    while len(states) < length:
        depends_on_previous = rng.random() < 0.7
        states.append(
            (3 * states[-1] + rng.randrange(2)) % 40
            if depends_on_previous
            else int(rng.paretovariate(0.4))
        )
    return " ".join(f"w{state}" for state in states)


def test_sharded_scores_match_sequential_sampler(spark):
    rng = random.Random(4)
    training = generate_edge_case_docs() + [
        Doc(1000 + i, generate_markov_text(rng, 150)) for i in range(40)
    ]
    training.append(Doc(1100, "Hot " * 18_000))
    held_out = [Doc(2000 + i, generate_markov_text(rng, 200)) for i in range(6)]
    settings = Settings(
        burn_in=1, samples=2, shard_tokens=10_000, fan_out=3, common_words=30
    )
    docs = training + held_out
    scored_rows = score_corpus(
        make_corpus(spark, docs), make_corpus(spark, training), settings
    ).collect()

    counts = Counter(token for doc in training for token in tokens(doc.text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_unigram_stats(doc):
        token_counts = [counts[token] for token in tokens(doc.text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            doc.doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            round(base_score, 3),
        )

    assert bag((*row[:4], round(row.base_score, 3)) for row in scored_rows) == bag(
        map(compute_unigram_stats, docs)
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    for doc, expected in zip(
        held_out, compute_sequential_scores(training, held_out, settings)
    ):
        row = rows_by_id[doc.doc_id]
        assert row.score == pytest.approx(expected, rel=0.02)
        assert row.score > 0.85 * row.base_score
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


FAST_SETTINGS = Settings(burn_in=0, samples=1)


@pytest.mark.parametrize("docs", [[], [Doc(1, "never seen"), Doc(2, None)]])
def test_handles_empty_training_corpus(spark, docs):
    scores_df = score_corpus(
        make_corpus(spark, docs), make_corpus(spark, []), FAST_SETTINGS
    )
    assert bag(scores_df) == bag(
        (doc.doc_id, len(tokens(doc.text)), 0, 0, 0.0, 0.0, 1.0) for doc in docs
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        Settings(discount=1.0)
