"""Tokenize a chunk of texts into dictionary-encoded words, so that downstream work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cupel.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_binary,
    sliding_uint64_view,
    lengths_to_parent_indices,
    splitmix64,
)

# Sets of word separator bytes. Non-ASCII bytes are always part of a word.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Start and end markers, hashed like words. They contain spaces, so they never occur as real words.
TEXT_START = np.uint64(xxhash.xxh3_64_intdigest(b" start "))
TEXT_END = np.uint64(xxhash.xxh3_64_intdigest(b" end "))

# Words of up to this many bytes use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts())

    def hashes(self) -> np.ndarray:
        return hash_words(self.vocabulary.to_numpy(zero_copy_only=False))[self.codes]

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one integer or boolean per vocabulary entry, over the words of each text."""
        values = vocab_values.to_numpy(zero_copy_only=False)
        return np.diff(lengths_to_offsets(values[self.codes])[self.bounds])

    def only(self, vocab_mask: pa.Array) -> TokenizedTexts:
        """Keep only the words whose entry in ``vocab_mask`` is true."""
        mask = vocab_mask.to_numpy(zero_copy_only=False)
        codes = (np.cumsum(mask) - 1)[self.codes[mask[self.codes]]]
        return TokenizedTexts(
            self.vocabulary.filter(vocab_mask),
            codes,
            lengths_to_offsets(self.total(vocab_mask)),
        )


def hash_words(words: Sequence[str | bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Split texts into non-empty words on any byte in ``separators``, lowercasing ASCII letters if ``lower`` is set."""
    data, offsets = flatten_binary(texts)
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = data.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    encoded = binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each whitespace-delimited, ASCII-lowercased word, and the word count of each text.

    Skips building the vocabulary, which dominates the cost of ``split_words``. The hashes are not compatible with
    those from ``hash_words``.
    """
    parts = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *parts, b" " * 7]).lower()
    codes = np.frombuffer(data, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]

    def read_blocks(offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return sliding_uint64_view(data)[offsets] >> (
            64 - 8 * np.minimum(n_bytes, 8)
        ).view(np.uint64)

    hashes = splitmix64(splitmix64(lengths) + read_blocks(starts, lengths))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = splitmix64(
            hashes[pending] + read_blocks(starts[pending] + offset, remaining_bytes)
        )
        pending = pending[remaining_bytes > 8]
    spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    hashes[pending] = hash_words(
        [data[start : start + length] for start, length in spans]
    )
    return hashes, np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(part) + 1 for part in parts]))
    )
