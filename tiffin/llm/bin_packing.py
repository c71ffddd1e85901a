"""Bin packing on a histogram of item sizes: dominance reduction, then best fit decreasing.

Items of the same size are interchangeable, so identical bins are processed as a group. Running time
depends only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class Bins(NamedTuple):
    """A group of ``count`` identical bins. ``content`` holds (item size, items per bin) pairs."""

    count: int
    content: tuple[tuple[int, int], ...]
    room: int

    def some_with(self, count: int, size: int, n_items: int) -> "Bins":
        return Bins(count, (*self.content, (size, n_items)), self.room - size * n_items)


def pack(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Pack all items of a histogram, which maps sizes to counts, into bins."""
    fixed_bins, remaining = fix_dominant_bins(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Bins], dict[int, int]]:
    """Apply the reduction of Martello and Toth (1990), returning the fixed bins and remaining items.

    Item set A dominates B if B can be partitioned into subsets, each no larger than a distinct item
    of A. A bin of up to three items that dominates every other bin containing its first item belongs
    to some optimal packing, so it is fixed. Removing items only removes alternatives, so the same
    bin is repeated until its items run out.
    """
    if not all(1 <= size <= capacity for size in histogram):
        raise ValueError(f"item sizes must lie between 1 and {capacity}")
    size_counts = np.zeros(capacity + 1, np.int64)
    size_counts[list(histogram)] = list(histogram.values())

    fixed_bins, prev_n_fixed = [], -1
    while len(fixed_bins) > prev_n_fixed:
        prev_n_fixed = len(fixed_bins)
        for size in np.flatnonzero(size_counts)[::-1].tolist():
            while (
                size_counts[size]
                and (completion := _find_dominant_completion(size_counts, size))
                is not None
            ):
                content = Counter([size, *completion])
                n_bins = min(int(size_counts[item]) // n for item, n in content.items())
                size_counts[list(content)] -= n_bins * np.array(list(content.values()))
                fixed_bins.append(
                    Bins(
                        n_bins,
                        tuple(content.items()),
                        capacity - size - sum(completion),
                    )
                )
    return fixed_bins, {
        size: int(size_counts[size]) for size in np.flatnonzero(size_counts).tolist()
    }


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    by_free_space = attrgetter("room")
    bins: list[Bins] = []
    for size, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            best_index = bisect_left(bins, size, key=by_free_space)
            best_fit = (
                bins.pop(best_index)
                if best_index < len(bins)
                else Bins(n_remaining, (), capacity)
            )
            # A bin stays the best fit for items of this size until no more of them fit.
            items_per_bin = min(best_fit.room // size, n_remaining)
            n_filled = min(best_fit.count, n_remaining // items_per_bin)
            insort(
                bins,
                best_fit.some_with(n_filled, size, items_per_bin),
                key=by_free_space,
            )
            if best_fit.content and n_filled < best_fit.count:
                insort(
                    bins,
                    best_fit._replace(count=best_fit.count - n_filled),
                    key=by_free_space,
                )
            n_remaining -= n_filled * items_per_bin
    return bins


def _find_dominant_completion(
    size_counts: np.ndarray, size: int
) -> tuple[int, ...] | None:
    """Return the sizes that complete a dominant bin for an item of ``size``, or None if undetermined."""
    free_space = len(size_counts) - 1 - size
    available = size_counts[: free_space + 1].copy()
    if size <= free_space:
        available[size] -= 1
    if available[free_space]:
        return (free_space,)
    items = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(items):
        return ()
    if len(items) >= 3 and items[:3].sum() <= free_space:
        return None

    largest = int(items[-1])
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if (items + items[pair_indices])[pair_indices >= 0].max(initial=0) <= largest:
        return (largest,)
    if pair_indices[-1] < 0:
        return None
    second = int(items[pair_indices[-1]])
    larger_items = items[items > second]
    return (
        (largest, second)
        if len(larger_items) < 2 or larger_items[:2].sum() > free_space
        else None
    )
