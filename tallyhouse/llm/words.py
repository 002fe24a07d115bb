"""Split a chunk of texts into words, and hash words and word n-grams."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
)

_SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(_SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


PRESERVE_CASE = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
WITHOUT_PUNCTUATION = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum()),
    lower_case=True,
)


@dataclass(frozen=True)
class Words:
    """The words of several texts, flattened and dictionary-encoded.

    Word `i` is `vocabulary[codes[i]]` and spans bytes `starts[i]:ends[i]` of the concatenated
    texts. Text `t` contains words `bounds[t]:bounds[t + 1]`.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into words using one of this module's translation tables."""
        raw, text_offsets = flatten_bytes(texts)
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = data != _SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = binary_column(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        word_offsets = np.searchsorted(starts, text_offsets)
        return cls(
            words.indices.to_numpy(), words.dictionary, starts, ends, word_offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, unique_words), np.uint64)[self.codes]

    def windows(self, ngram_size: int) -> np.ndarray:
        """Return the start index of each word n-gram that does not cross a text boundary."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_pairs(first: np.ndarray, second: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each ordered pair of 64-bit integers."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15 + 2 * seed) + second)


def hash_windows(hashes: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes by combining windows of doubling size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = hash_pairs(hashes[:-step], hashes[step:], seed)
        current_size += step
    return hashes
