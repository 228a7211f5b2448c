"""Tests for language identification accuracy and rejection on held-out text."""

import random

import numpy as np
import pytest

from spanhouse import SpanhouseError
from spanhouse.llm import language_id
from spanhouse.llm.language_id import (
    MAX_LANGUAGES,
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from spanhouse.llm.tasks import map_batches
from spanhouse.operators.skew import MAX_BROADCAST_ROWS
from tests.helpers import bag, setting
from tests.llm.corpora import Doc, make_corpus, collect_docs, generate_text

# Synthetic languages. The last uses two scripts, which a single centroid cannot represent well.
ALPHABETS = (
    ("one", "aeiklmnost"),
    ("two", "aeoudrszün"),
    ("three", "aiopvz"),
    ("three", "аиопвз"),
)


def samples(seed, count, length_range):
    rng = random.Random(seed)
    alphabets = [ALPHABETS[i % len(ALPHABETS)] for i in range(count)]
    return [
        Doc(i, generate_text(rng, rng.randint(*length_range), letters), lang)
        for i, (lang, letters) in enumerate(alphabets)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [
        Doc(None, None, "one"),
        Doc(1, "12 34", "digits"),
        Doc(2, "qqq", None),
    ]
    return fit_languages(
        make_corpus(spark, samples(0, 240, (50, 200)) + invalid_docs), 2, 50
    )


def test_fits_centroids_for_each_language_with_letters(model):
    assert (
        set(model.languages) == {"one", "two", "three"}
        and model.languages.count("three") == 2
    )


def test_identifies_and_accepts_unseen_texts_of_any_length(spark, model):
    docs = samples(1, 120, (6, 40)) + [
        Doc(120, generate_text(random.Random(2), 90_000).upper(), "one")
    ]
    unlabelled_df = make_corpus(spark, [doc._replace(lang=None) for doc in docs])
    predictions = identify_languages(unlabelled_df, model).orderBy("doc_id").collect()
    assert [(row.lang, row.rejected) for row in predictions] == [
        (doc.lang, False) for doc in docs
    ]
    assert (
        all(0 < row.score <= 1 for row in predictions) and predictions[-1].score > 0.95
    )


def test_texts_far_from_every_centroid_are_rejected(spark, model):
    rng = random.Random(3)
    no_letter_docs = [Doc(1, None), Doc(2, ""), Doc(None, "12 + 34 … 😀 ́")]
    unknown_docs = [
        Doc(3, generate_text(rng, 80, "αβγδεζηθ")),
        Doc(4, generate_text(rng, 80, "bcfghjqwxya")),
    ]
    known_docs = [Doc(5, generate_text(rng, 80), None, None)] * 2
    df = make_corpus(spark, no_letter_docs + unknown_docs + known_docs)
    predictions = {row.doc_id: row for row in identify_languages(df, model).collect()}
    assert all(
        predictions[doc.doc_id][1:] == ("und", 0.0, True) for doc in no_letter_docs
    )
    assert all(
        predictions[doc.doc_id].rejected and predictions[doc.doc_id].lang != "und"
        for doc in unknown_docs
    )
    assert collect_docs(drop_unidentified(df, model)) == known_docs


@pytest.mark.parametrize(
    ("copies", "broadcast"), [(320, "1000"), (20_000, "1000"), (20_000, "0")]
)
def test_duplicate_short_texts_do_not_bias_model(spark, copies, broadcast):
    rng = random.Random(4)
    clean_docs = [Doc(i, generate_text(rng, 60, "аиопвз"), "large") for i in range(600)]
    clean_docs += [
        Doc(600 + i, generate_text(rng, rng.randint(6, 80)), "small") for i in range(40)
    ]
    duplicates = [Doc(1000 + i, "kim", "small") for i in range(copies)]
    df = make_corpus(spark, clean_docs + duplicates)
    with setting(spark, MAX_BROADCAST_ROWS, broadcast):
        model = fit_languages(df, 2, 20)
    result_df = identify_languages(df, model).select("doc_id", "lang", "rejected")
    assert bag(result_df) == bag(
        [(doc.doc_id, doc.lang, False) for doc in clean_docs + duplicates]
    )
    deduplicated_model = fit_languages(
        make_corpus(spark, clean_docs + duplicates[:1]), 2, 20
    )
    assert np.array_equal(model.idf, deduplicated_model.idf)
    assert np.array_equal(model.centroids, deduplicated_model.centroids)


def test_more_shuffle_partitions_do_not_add_feature_count_rows_for_duplicates(
    spark, monkeypatch
):
    rng = random.Random(7)
    df = make_corpus(spark, [Doc(i, generate_text(rng, 100)) for i in range(100)] * 2)
    row_counts, idf_weights = [], []

    def spy_map_batches(input_df, function, schema):
        mapped_df = map_batches(input_df, function, schema)
        if "feature" in mapped_df.columns:
            row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(language_id, "map_batches", spy_map_batches)
    for partitions in ("2", "20"):
        with (
            setting(spark, "spark.sql.shuffle.partitions", partitions),
            setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        ):
            idf_weights.append(fit_languages(df, 1, 20).idf)
    assert row_counts[0] == row_counts[1]
    assert np.array_equal(*idf_weights)


@pytest.mark.parametrize(
    ("scripts", "each_has", "examples"),
    [
        (["аиопвзклмн"], 20, 1000),
        (["аиопвз", "αβγδεζ", "աբգդեզ", "אבגדהו", "აბგდევ"], 5, 20),
    ],
)
def test_keeps_rare_scripts_and_drops_noise(spark, scripts, each_has, examples):
    rng = random.Random(5)
    clean_docs = [Doc(1, generate_text(rng, 60)) for _ in range(380)]
    clean_docs += [
        Doc(2, generate_text(rng, 60, letters)) for letters in scripts * each_has
    ]
    clean_docs += [Doc(3, generate_text(rng, 30, letters), None) for letters in scripts]
    # Synthetic noise: texts with disjoint alphabets, and texts that repeat a single word.
    noise_alphabets = [
        "".join(chr(0x4E00 + 9 * i + offset) for offset in range(9)) for i in range(8)
    ]
    noise_docs = [
        Doc(4, generate_text(rng, 60, letters)) for letters in noise_alphabets
    ]
    noise_docs += [Doc(5, "qxq " * (200 + i)) for i in range(8)]
    df = make_corpus(spark, clean_docs + noise_docs)
    model = fit_languages(df, max_examples_per_language=examples)
    assert bag(collect_docs(drop_unidentified(df, model))) == bag(clean_docs)


def test_sample_dominated_by_near_duplicates_does_not_cause_rejections(spark):
    rng = random.Random(6)
    docs = [Doc(i, generate_text(rng, rng.randint(6, 80))) for i in range(40)]
    docs += [Doc(100 + i, f"kim {i}") for i in range(5000)]
    df = make_corpus(spark, docs)
    assert drop_unidentified(df, fit_languages(df, 2, 20)).count() == len(docs)


def test_handles_empty_training_set_and_empty_input(spark, model):
    result_df = identify_languages(
        make_corpus(spark, [Doc(1, "words")]), fit_languages(make_corpus(spark, []))
    )
    assert bag(result_df) == bag([(1, "und", 0.0, True)])
    assert identify_languages(make_corpus(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(SpanhouseError):
        fit_languages(
            make_corpus(spark, [Doc(i, "a", str(i)) for i in range(MAX_LANGUAGES + 1)])
        )
