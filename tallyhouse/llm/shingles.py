"""Compute word shingles, MinHash values and exact Jaccard similarities for a chunk of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import lengths_to_offsets, expand_ranges, run_starts
from tallyhouse.llm.words import LOWER_CASE, Words, hash_windows, mix64

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Shingles:
    """Hashed word n-grams. Text `t` has `hashes[bounds[t]:bounds[t + 1]]`, which is never empty."""

    hashes: np.ndarray
    bounds: np.ndarray
    has_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build `width`-word shingles, lowercasing A-Z and padding shorter texts to one shingle."""
        words = Words.of(texts, LOWER_CASE)
        lengths = np.maximum(words.counts, width)
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], lengths - words.counts), 0
        )
        counts = lengths - width + 1
        hashes = hash_windows(padded, width)[
            expand_ranges(lengths_to_offsets(lengths)[:-1], counts)
        ]
        return cls(hashes, lengths_to_offsets(counts), words.counts > 0)

    def digests(self) -> np.ndarray:
        """Return two 64-bit digests per text, equal for texts with the same shingles."""
        halves = (self.hashes, mix64(self.hashes))
        return np.column_stack(
            [np.add.reduceat(half, self.bounds[:-1]) for half in halves]
        )

    def min_hashes(self, n_permutations: int) -> np.ndarray:
        """Return a 16-bit MinHash value for each text and permutation."""
        multipliers = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        values = self.hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        minima = np.empty((n_permutations, len(self.has_words)), np.uint32)
        for multiplier, row in zip(multipliers, minima):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, self.bounds[:-1], out=row)
        return np.ascontiguousarray(mix64(minima.T.astype(np.uint64)), dtype="<u2")

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Return the pairwise Jaccard similarity matrix of the texts in `left` and `right`.

        Intersection sizes are products of incidence matrices restricted to shared shingles, so
        entries that compare a text with itself are not meaningful.
        """
        n_texts = len(self.has_words)
        _, shingle_ids = np.unique(self.hashes, return_inverse=True)
        pair_keys = np.sort(
            shingle_ids * n_texts + np.repeat(np.arange(n_texts), np.diff(self.bounds))
        )
        shingle_ids, text_ids = np.divmod(pair_keys[run_starts(pair_keys)], n_texts)
        sizes = np.bincount(text_ids)
        is_shared = np.bincount(shingle_ids) > 1
        mask = is_shared[shingle_ids]
        columns = lengths_to_offsets(is_shared)[shingle_ids[mask]]
        text_ids = text_ids[mask]
        intersections = np.zeros((len(sizes[left]), len(sizes[right])))
        for offset in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
            start, stop = np.searchsorted(
                columns, [offset, offset + _SHINGLES_PER_PRODUCT]
            )
            incidence = np.zeros((n_texts, _SHINGLES_PER_PRODUCT), np.float32)
            incidence[text_ids[start:stop], columns[start:stop] - offset] = 1
            intersections += incidence[left] @ incidence[right].T
        return intersections / (sizes[left, None] + sizes[right] - intersections)
