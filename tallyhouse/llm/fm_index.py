"""A word-level FM-index over a single shard, with vectorized phrase search.

Based on Ferragina and Manzini, "Opportunistic data structures with applications" (2000).
"""

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, expand_ranges


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text`, which must end in a unique sentinel symbol.

    Suffixes are first sorted by the longest prefix that fits in an int64 key. Ties are then
    resolved by prefix doubling; in natural language, few remain after the first pass.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 8)
    prefix_len = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = (keys << symbol_bits) | padded[offset : offset + size]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        order[rows] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8 + 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[block] + np.bitwise_count(self._blocks[block] & mask)


class WaveletTree:
    """A wavelet tree in the pointerless wavelet matrix layout, with one bit vector per symbol bit.

    Each level partitions the symbols by one bit, least significant first, so the leaves end up
    sorted. A traversal therefore yields a symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        If `symbols` is omitted, use the symbol stored at each position.
        """
        for bit, level in enumerate(self._levels):
            is_set = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ones_before = level.rank(positions)
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """A text's Burrows-Wheeler transform and a suffix array sampled every `sample_rate` symbols."""

    def __init__(self, text: np.ndarray, sample_rate: int = 16):
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled_rows = BitVector(is_sampled)
        self._sampled_starts = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search for each row of `phrases`; return the row index and text offset of every match."""
        active = np.arange(len(phrases))
        bounds = np.tile([[0], [self._size]], len(phrases))
        for column in reversed(range(phrases.shape[1])):
            bounds = self._preceding.sorted_rank(bounds, phrases[active, column])
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return np.repeat(active, counts), self._locate(expand_ranges(bounds[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text offsets by following the LF mapping to a sampled row."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled_rows.get(rows)
            starts[pending[is_sampled]] = (
                self._sampled_starts[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts
