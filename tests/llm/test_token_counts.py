"""Tests that token counts match those from encoding each text without splitting."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spanhouse import SpanhouseError
from spanhouse.llm.token_counts import _ENCODERS, _split_text, count_tokens
from tests.helpers import bag
from tests.llm.corpora import Doc, make_corpus, generate_edge_case_docs

TOKENIZERS = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = (
    *("the", "A", "it's", "1", "23", "é", "é", "語", "😀", "▁", "_", ".", "\0"),
    *(" ", " ", " ", " ", "  ", "\n", "\t", " ", "<s>", "</s>", "<|endoftext|>"),
)


def load_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splitting_at_every_safe_boundary_preserves_counts(spark, name):
    rng = random.Random(0)
    docs = generate_edge_case_docs() + [
        Doc(i, "".join(rng.choices(FRAGMENTS, k=60))) for i in range(300)
    ]
    counts_df = count_tokens(
        make_corpus(spark, docs), name, piece_chars=1, batch_bytes=2000
    )
    encode = load_encoder(name)
    texts = [(doc.doc_id, doc.text or "") for doc in docs]
    assert bag(counts_df) == bag(
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splits_long_texts_without_spaces(name):
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    split_encoder = _ENCODERS[path.suffix](path.read_bytes())
    encode = load_encoder(name)
    for unit in ("日本語の文。", "word\n", '{"key":12},', "we'll\t<|endoftext|>"):
        chunks = list(_split_text(unit * 2000, split_encoder, 100))
        assert max(len(chunk) for _, chunk in chunks) < 130
        assert sum(sign * len(encode(chunk)) for sign, chunk in chunks) == len(
            encode(unit * 2000)
        )


def test_empty_corpus_returns_no_counts(spark):
    assert count_tokens(make_corpus(spark, []), "piece_bpe_32k.model").collect() == []


def test_rejects_unsupported_tokenizer_file_type(spark):
    with pytest.raises(SpanhouseError):
        count_tokens(make_corpus(spark, []), "README.md")
