"""Count tokens with a pretrained tokenizer in an Arrow UDF.

Only the counts are returned to the JVM. Long texts are split at boundaries that do not affect
tokenization and encoded in batches of similar byte size, so memory use is independent of length.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from spanhouse.errors import SpanhouseError
from spanhouse.llm.corpus import select_texts
from spanhouse.llm.tasks import MEGABYTE, ship_package

_MAX_FILE_BYTES = 64 * MEGABYTE

# Split points must follow a letter or digit, and are checked with this much context on each side.
_LETTER_OR_DIGIT = re.compile(r"[^\W_]")
_CONTEXT_CHARS = 8

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    tokenizer_dir: str | None = None,
    piece_chars: int = 2048,
    batch_bytes: int = MEGABYTE // 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicates.

    ``tokenizer`` names a SentencePiece ``.model`` or Hugging Face ``.json`` file in
    ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. The file is
    broadcast to the executors and must be at most 64 MB. No special tokens, truncation or padding
    are applied. Null or empty text has no tokens, and null ids are preserved.

    After every ``piece_chars`` characters, text is split at the first boundary that no token can
    span. The boundary need not be whitespace, so lists, minified data and scripts without spaces
    are split too. Text with no such boundary, such as one repeated letter, is encoded whole.
    """
    if piece_chars < 1:
        raise ValueError("a piece needs room for a character")
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / tokenizer
    if path.suffix not in _ENCODERS or path.stat().st_size > _MAX_FILE_BYTES:
        raise SpanhouseError(
            f"{path} is not a .model or .json tokenizer of at most 64 MB"
        )
    ship_package(docs.sparkSession)
    encoder_cls = _ENCODERS[path.suffix]
    model_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_cls(model_broadcast.value)
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            for rows, signs, pieces in _batch_text_pieces(
                batch, encoder, piece_chars, batch_bytes
            ):
                np.add.at(counts, rows, np.multiply(signs, encoder.lengths(pieces)))
            yield pa.array(counts)

    return select_texts(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(F.make_valid_utf8("text")).alias("n_tokens"),
    )


class _SentencePieceEncoder:
    """Wraps a SentencePiece model, which only merges characters adjacent in a vocabulary entry."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self._joined = _char_bigrams(
            self._model.id_to_piece(list(range(self._model.get_piece_size())))
        )

    def lengths(self, pieces: Sequence[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(pieces, num_threads=1)]

    def parts(self, left: str, right: str) -> bool:
        """Return whether a token boundary separates ``left`` and ``right`` in any context."""
        if (left[-1] + right[0]).replace(" ", _SPACE_MARK) in self._joined:
            return False
        context = left + right
        is_normalized = self._model.normalize(context).endswith(
            context.replace(" ", _SPACE_MARK)
        )
        # Consecutive unknown characters are encoded as a single token.
        return is_normalized and self._model.unk_id() not in self._model.encode(
            left[-1]
        )


class _HuggingFaceEncoder:
    """Wraps a Hugging Face tokenizer, which never merges across pre-tokenizer word boundaries."""

    def __init__(self, content: bytes):
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._normalizer = self._model.normalizer or normalizers.Sequence([])
        self._splitter = self._model.pre_tokenizer or pre_tokenizers.Sequence([])
        added_tokens = self._model.get_added_tokens_decoder().values()
        self._joined = _char_bigrams(token.content.lower() for token in added_tokens)
        self._takes_space = any(token.rstrip for token in added_tokens)

    def lengths(self, pieces: Sequence[str]) -> list[int]:
        return [
            len(ids)
            for ids in self._model.encode_batch_fast(pieces, add_special_tokens=False)
        ]

    def parts(self, left: str, right: str) -> bool:
        """Return whether a token boundary separates ``left`` and ``right`` in any context."""
        next_char = right[0]
        if (
            unicodedata.category(next_char)[0] in "LMN"
            or (left[-1] + next_char).lower() in self._joined
            or (self._takes_space and next_char.isspace())
        ):
            return False
        left_words = self._words(left)
        return self._words(left + right)[: len(left_words)] == left_words

    def _words(self, text: str) -> list[str]:
        pre_tokens = self._splitter.pre_tokenize_str(
            self._normalizer.normalize_str(text)
        )
        return [word for word, _ in pre_tokens]


_Encoder = _SentencePieceEncoder | _HuggingFaceEncoder
_ENCODERS = {".model": _SentencePieceEncoder, ".json": _HuggingFaceEncoder}


def _char_bigrams(tokens: Iterable[str]) -> frozenset[str]:
    return frozenset(
        first + second for token in tokens for first, second in pairwise(token)
    )


def _find_next_split(text: str, start: int, encoder: _Encoder) -> int | None:
    for match in _LETTER_OR_DIGIT.finditer(text, start, len(text) - 1):
        split = match.end()
        if encoder.parts(
            text[max(split - _CONTEXT_CHARS, 0) : split],
            text[split : split + _CONTEXT_CHARS],
        ):
            return split
    return None


def _split_text(
    text: str, encoder: _Encoder, piece_chars: int
) -> Iterator[tuple[int, str]]:
    """Yield ``(sign, piece)`` pairs whose signed token counts sum to the text's token count.

    Tokenizers treat the start of a text specially, so each piece overlaps the previous one by one
    character. That character is also yielded with sign -1 to subtract its token count.
    """
    start = 0
    while split := _find_next_split(text, start + piece_chars, encoder):
        yield 1, text[start:split]
        start = split - 1
        yield -1, text[start]
    yield 1, text[start:]


def _batch_text_pieces(
    batch: pa.Array, encoder: _Encoder, piece_chars: int, batch_bytes: int
) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Yield text pieces in batches of about ``batch_bytes``, with their row indices and signs."""
    rows = []
    signs = []
    pieces = []
    buffered_bytes = 0
    for row, text in enumerate(batch):
        for sign, piece in _split_text(text.as_py(), encoder, piece_chars):
            rows.append(row)
            signs.append(sign)
            pieces.append(piece)
            buffered_bytes += len(piece.encode())
            if buffered_bytes >= batch_bytes:
                yield rows, signs, pieces
                rows = []
                signs = []
                pieces = []
                buffered_bytes = 0
    if rows:
        yield rows, signs, pieces
