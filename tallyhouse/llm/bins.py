"""Bin packing for a bounded group of items. Each fixed-capacity bin is a list of item sizes."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

Bin = Sequence[int]


class _CapacityTree:
    """Segment tree over remaining capacity; each node counts the open bins in its range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._bins = [0] * (2 * self._leaves)

    def count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._bins[node] += delta
            node >>= 1

    def tightest(self, size: int) -> int | None:
        """Return the smallest remaining capacity that fits `size`, or None if no open bin does."""
        node = self._leaves + size
        while not self._bins[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._bins[2 * node] else 2 * node + 1
        return node - self._leaves


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in descending size order, placing each in the fullest bin it fits in."""
    bins = []
    bins_by_remaining = defaultdict(list)
    tree = _CapacityTree(capacity)
    for size in sorted(sizes, reverse=True):
        remaining = tree.tightest(size)
        if remaining is None:
            remaining, target_bin = capacity, []
            bins.append(target_bin)
        else:
            target_bin = bins_by_remaining[remaining].pop()
            tree.count(remaining, -1)
        target_bin.append(size)
        if remaining > size:
            bins_by_remaining[remaining - size].append(target_bin)
            tree.count(remaining - size, +1)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total item size plus unavoidable waste."""
    counts, unfilled, waste = Counter(sizes), 0, 0
    for remaining in range(1, (capacity + 1) // 2):
        unfilled += remaining * (counts[capacity - remaining] - counts[remaining])
        waste = max(waste, unfilled)
    return -(-(sum(sizes) + waste) // capacity)


class _SearchState:
    """Unassigned items and remaining step budget of the bin completion search."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.steps_left = max_steps
        self._capacity = capacity
        self._counts = [0] * (capacity + 1)
        self._present = 0
        self.put_back(sizes)

    def __bool__(self) -> bool:
        return self._present != 0

    def sizes(self) -> list[int]:
        return [size for size, count in enumerate(self._counts) for _ in range(count)]

    def take(self, sizes: Bin) -> None:
        for size in sizes:
            self._counts[size] -= 1
            if not self._counts[size]:
                self._present ^= 1 << size

    def put_back(self, sizes: Bin) -> None:
        for size in sizes:
            self._counts[size] += 1
            self._present |= 1 << size

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest unassigned item, fullest first.

        The items of a yielded bin stay assigned until the generator resumes.
        """
        largest = self._largest(self._capacity)
        remaining = self._capacity - largest
        self.take([largest])
        for waste in range(min(remaining, max_waste) + 1):
            for subset in self._fillings(remaining - waste, largest):
                self.take(subset)
                if not self._is_dominated(subset, waste):
                    yield (largest, *subset)
                self.put_back(subset)
            if self._counts[remaining - waste]:
                break  # A single item of this size dominates every subset with a smaller sum.
        self.put_back([largest])

    def _largest(self, max_size: int) -> int:
        return (self._present & ((2 << max_size) - 1)).bit_length() - 1

    def _fillings(self, total: int, max_size: int) -> Iterator[tuple[int, ...]]:
        """Yield the multisets of sizes up to `max_size` that sum to `total`, large items first."""
        if not total:
            yield ()
            return
        smallest = (self._present & -self._present).bit_length() - 1
        size = self._largest(min(total, max_size))
        while (
            size > 0 and self.steps_left > 0 and -(-total // size) * smallest <= total
        ):
            for copies in range(min(self._counts[size], total // size), 0, -1):
                self.steps_left -= 1
                for rest in self._fillings(total - copies * size, size - 1):
                    yield (size,) * copies + rest
            size = self._largest(min(size - 1, total - smallest))

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Check if an unassigned item could be added, or replace items of no greater total size."""
        if self._largest(waste) > 0 or any(
            self._largest(size + waste) > size for size in subset
        ):
            return True
        subset_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= subset_sums << size
            subset_sums |= multi_item_sums | 1 << size
        slack = 0
        while slack < waste:
            shift = min(slack + 1, waste - slack)
            multi_item_sums = multi_item_sums | multi_item_sums << shift
            slack = slack + shift
        return bool(multi_item_sums & self._present)


def bin_completion(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items by branch and bound within `max_steps`, using no more bins than best fit.

    Based on Korf, "A new algorithm for optimal bin packing" (2002). Each search level completes
    one bin containing the largest unassigned item. A branch is pruned once its waste rules out
    using fewer bins than the incumbent. The result is optimal if the search finishes within the
    budget. Otherwise best fit completes the current branch, which may still beat the incumbent.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    state, bins, waste = _SearchState(sizes, capacity, max_steps), [], 0

    def get_waste_budget() -> int:
        return (len(incumbent) - 1) * capacity - total_size - waste

    stack = [state.completions(get_waste_budget())]
    while stack and len(incumbent) > lower_bound:
        if len(bins) == len(stack):
            waste -= capacity - sum(bins.pop())
        completion = next(stack[-1], None)
        if completion is None:
            stack.pop()
            if state.steps_left <= 0:
                return min(
                    incumbent,
                    bins + best_fit_decreasing(state.sizes(), capacity),
                    key=len,
                )
            continue
        bins.append(completion)
        waste += capacity - sum(completion)
        if not state:
            incumbent = min(incumbent, list(bins), key=len)
        elif get_waste_budget() >= 0:
            stack.append(state.completions(get_waste_budget()))
    return incumbent


def items_in_bin_order(sizes: np.ndarray, bins: list[Bin]) -> np.ndarray:
    """Return the item indices in bin order. Items of equal size keep their input order."""
    packed_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    item_indices = np.empty(len(sizes), np.int64)
    item_indices[np.argsort(packed_sizes, kind="stable")] = np.argsort(
        sizes, kind="stable"
    )
    return item_indices
