"""Vectorized word tokenization for batches of text, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from spanhouse.llm.arrays import hash_keys, concat_ranges

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Tokenization modes: byte translation tables that map separators to spaces. Lowercasing applies
# only to A-Z, and non-ASCII characters are always treated as word characters.
CASE_SENSITIVE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_CASE = CASE_SENSITIVE.lower()
ALPHANUMERIC = bytes.maketrans(_NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)).lower()

# Bit masks that select the first 0 to 8 bytes of a little-endian integer.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 40


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively from 0.

    ``data`` holds every word followed by one space, and word ``i`` begins at byte ``edges[i]``.
    Text ``j`` contains the words in the range ``[bounds[j], bounds[j + 1])``.
    """

    data: bytes
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, mode: bytes) -> TokenizedTexts:
        """Tokenize ``texts`` using the given tokenization mode. Texts must not be null."""
        encoded = texts.cast(pa.large_binary())
        raw = np.frombuffer(
            b" ".join([*encoded.to_pylist(), b""]).translate(mode), np.uint8
        )
        is_word_byte = raw != _SPACE
        is_word_end = np.roll(is_word_byte, 1) & ~is_word_byte
        text_ends = np.cumsum(pc.binary_length(encoded).to_numpy() + 1)
        bounds = np.searchsorted(np.flatnonzero(is_word_end), np.append(0, text_ends))
        data = raw[is_word_byte | is_word_end]
        return cls(
            data.tobytes(), np.append(0, np.flatnonzero(data == _SPACE) + 1), bounds
        )

    def __len__(self) -> int:
        return len(self.edges) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def joined(self, start: int, stop: int) -> bytes:
        """Return the words in ``[start, stop)``, joined by single spaces."""
        return (
            self.data[self.edges[start] : self.edges[stop] - 1] if start < stop else b""
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each n-gram of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(self), buffers
        ).dictionary_encode()
        return pc.ascii_rtrim(encoded.dictionary, " "), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, vectorized over 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        starts = self.edges[:-1]
        sizes = np.diff(self.edges)
        hashes = hash_keys(chunks[starts] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip"))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = chunks[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = hash_keys(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for index in pending.tolist():
            hashes[index] = xxh3_64_intdigest(self.joined(index, index + 1))
        return hashes
