"""Tests for tokenizing, hashing and rebatching texts."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spanhouse.llm.arrays import merge_spans, rolling_hashes
from spanhouse.llm.tasks import ROW_BYTES, rebatch_by_bytes
from spanhouse.llm.words import ALPHANUMERIC, CASE_SENSITIVE, LOWER_CASE, TokenizedTexts
from tests.llm.corpora import lower, words

TEXTS = st.lists(st.text("aB \t\n\x0b\x1c\0_-9é 😀", max_size=60), max_size=6)
no_deadline = settings(deadline=None)


def split(texts, mode):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()), mode)
    terms, indices = tokenized.vocabulary()
    tokens = terms.take(indices).to_pylist()
    return [
        tokens[start:stop]
        for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@no_deadline
@given(TEXTS)
def test_tokenization_matches_reference_patterns(texts):
    assert split(texts, CASE_SENSITIVE) == [words(text) for text in texts]
    assert split(texts, LOWER_CASE) == [words(lower(text)) for text in texts]
    token_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert split(texts, ALPHANUMERIC) == [
        token_pattern.findall(lower(text)) for text in texts
    ]


def test_words_that_differ_in_any_one_byte_hash_differently():
    tokens = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(12)
    ]
    hashes = TokenizedTexts.of(
        pa.array([" ".join(tokens), "\n".join(tokens[::-1])]), CASE_SENSITIVE
    ).hashes()
    assert len(set(hashes)) == len(tokens)
    assert list(hashes) == list(hashes[::-1])


@no_deadline
@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 6))
def test_rolling_hashes_match_iff_windows_are_equal(tokens, width):
    hashes = rolling_hashes(
        TokenizedTexts.of(pa.array([" ".join(tokens)]), CASE_SENSITIVE).hashes(), width
    )
    windows = [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5)), max_size=8))
def test_merged_spans_preserve_coverage_without_overlap_or_adjacency(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    starts, stops = merge_spans(starts, starts + lengths)
    covered = [position for span in zip(starts, stops) for position in range(*span)]
    assert covered == sorted(
        {start + offset for start, length in spans for offset in range(length)}
    )
    assert (starts[1:] > stops[:-1]).all()


@no_deadline
@given(st.lists(TEXTS, max_size=4), st.integers(1, 900))
def test_rebatching_preserves_rows_and_bounds_batch_size(batches, max_bytes):
    input_batches = [
        pa.record_batch([pa.array(texts, pa.string())], ["text"]) for texts in batches
    ]
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(input_batches, max_bytes)
    ]
    assert sum(rebatched, []) == sum(batches, [])
    assert all(
        sum(len(text.encode()) + ROW_BYTES for text in batch[:-1]) < max_bytes
        for batch in rebatched
    )
