"""Recompress word sequences and select an anchor symbol for each window of words.

Based on Jeż, "Recompression: a simple and powerful technique for word equations" (2013). Each
phase replaces every run of one symbol, then every pair of a "left" and a "right" symbol, with a new
symbol. A symbol's name is a hash of what it replaces, and one bit of that hash determines its side,
so all tasks agree on both without sharing a dictionary. Identical passages therefore get identical
symbols, except at their boundaries.

Each symbol tracks its context: the words inspected to form it. Symbols whose context lies within a
window depend only on that window, so identical windows have exactly the same such symbols.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, run_starts
from tallyhouse.llm.words import hash_pairs

_INDEX_BITS = 32


@dataclass(frozen=True)
class Level:
    """Symbols in text order, with their hashes (`names`) and context word ranges `first:after`."""

    names: np.ndarray
    first: np.ndarray
    after: np.ndarray
    n_words: int

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> "Level":
        """Build the base level, with one symbol per word."""
        positions = np.arange(len(hashes), dtype=np.int32)
        return cls(hashes, positions, positions + 1, len(hashes))

    def name_runs(self) -> "Level":
        """Compress each maximal run. Its context includes both neighbours, which delimit it."""
        starts = run_starts(self.names)
        ends = np.append(starts[1:], len(self.names))
        hashes = hash_pairs(
            self.names[starts], (ends - starts).astype(np.uint64), seed=1
        )
        return self._above(hashes, starts - 1, ends)

    def name_pairs(self) -> "Level":
        """Compress each pair. Left symbols inspect the next symbol, right symbols the previous."""
        is_left = self.names & 1 == 1
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        starts = np.flatnonzero(~np.roll(is_pair_start, 1))
        hashes = self.names.copy()
        pair_starts = np.flatnonzero(is_pair_start)
        hashes[pair_starts] = hash_pairs(
            hashes[pair_starts], hashes[pair_starts + 1], seed=2
        )
        leftmost = starts - ~is_left[starts]
        return self._above(hashes[starts], leftmost, leftmost + 1)

    def least_within(
        self, windows: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the minimum symbol whose context is fully contained in each window.

        Returns a mask of the windows that have such a symbol, and the symbol's index for each.
        """
        n_started = lengths_to_offsets(
            np.bincount(self.first + 1, minlength=self.n_words + 1)
        )
        n_ended = lengths_to_offsets(
            np.bincount(self.after, minlength=self.n_words + 1)
        )
        start = n_started[windows + 1]
        stop = n_ended[windows + width + 1]
        has_symbol = start < stop
        return has_symbol, _range_argmin(
            self.names, start[has_symbol], stop[has_symbol]
        )

    def _above(
        self, hashes: np.ndarray, leftmost: np.ndarray, rightmost: np.ndarray
    ) -> "Level":
        """Build the next level. A symbol whose context is out of bounds fits in no window."""
        context_starts = np.append(self.first, np.int32(-1))[leftmost]
        context_ends = np.append(self.after, np.int32(self.n_words + 1))[rightmost]
        return Level(hashes, context_starts, context_ends, self.n_words)


def _range_argmin(
    hashes: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return the argmin of the hashes' upper 32 bits in each range, using a sparse table."""
    row = np.frexp(stop - start)[1].astype(np.int64) - 1
    table = np.empty((row.max(initial=0) + 1, len(hashes)), np.uint64)
    table[0] = hashes >> _INDEX_BITS << _INDEX_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for level in range(len(table) - 1):
        step = 1 << level
        np.minimum(
            table[level, :-step], table[level, step:], out=table[level + 1, :-step]
        )
    row_offset = row * len(hashes)
    minima = np.minimum(
        table.take(row_offset + start), table.take(row_offset + stop - (1 << row))
    )
    return (minima & (1 << _INDEX_BITS) - 1).astype(np.int64)


def count_phases(width: int) -> int:
    """Return the number of phases after which a context spans half a window.

    A context covers roughly 12 * (4/3)**phases - 12 words.
    """
    return max(int(np.log(width / 24 + 1) / np.log(4 / 3)), 1)


def find_anchors(
    hashes: np.ndarray, windows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor hash and the start position of the anchor's context.

    The anchor is the minimum of the highest-level symbols that depend only on the window, hashed
    together with its context. Identical windows have the same anchor at the same offset, and
    adjacent windows usually share one. Single words always qualify, so every window has an anchor.
    """
    anchors = np.empty(len(windows), np.uint64)
    positions = np.empty(len(windows), np.int64)
    pending = np.arange(len(windows))
    levels = [Level.of_words(hashes)]
    for _ in range(count_phases(width) if len(windows) else 0):
        levels.append(levels[-1].name_runs().name_pairs())
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    while len(pending):
        level = levels.pop()
        has_anchor, symbols = level.least_within(windows[pending], width)
        starts = level.first[symbols]
        ends = level.after[symbols]
        resolved = pending[has_anchor]
        anchors[resolved] = level.names[symbols] ^ (
            prefix_sums[ends] - prefix_sums[starts]
        ) * np.uint64(3)
        positions[resolved] = starts
        pending = pending[~has_anchor]
    return anchors, positions
