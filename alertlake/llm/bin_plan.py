"""Compute a bin packing plan from a histogram of item sizes.

Items of equal size are interchangeable, so a plan is a list of patterns with repeat counts.
Plan size and running time depend on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import chain, islice, repeat

# The item sizes in one bin, and the number of bins that use this pattern.
BinPattern = tuple[tuple[int, ...], int]


def _max_subset_sum(item_counts: Counter, sizes: list[int], capacity: int) -> int:
    """Return the largest subset sum of item sizes that does not exceed `capacity`."""
    reachable_sums = 1
    capacity_mask = (1 << capacity + 1) - 1
    for size in sizes:
        for _ in range(min(item_counts[size], capacity // size)):
            reachable_sums |= reachable_sums << size & capacity_mask
        if reachable_sums >> capacity:
            break
    return reachable_sums.bit_length() - 1


def _find_dominant_subset(
    item_counts: Counter, capacity: int
) -> tuple[int, ...] | None:
    """Return up to two items that dominate every other subset fitting in `capacity`, or None if none are found.

    Set A dominates set B if B can be partitioned so that each part fits in place of a distinct item of A.
    Swapping the parts for those items turns an optimal packing that uses B into one that uses A.
    """
    sizes = sorted(
        size for size, count in item_counts.items() if count and size <= capacity
    )
    if not sizes:
        return ()
    largest = sizes[-1]
    if largest == capacity or largest == _max_subset_sum(item_counts, sizes, capacity):
        return (largest,)

    def can_fit(count: int, larger_than: int) -> bool:
        ascending = chain.from_iterable(
            repeat(size, item_counts[size])
            for size in sizes[bisect_right(sizes, larger_than) :]
        )
        smallest = list(islice(ascending, count))
        return len(smallest) == count and sum(smallest) <= capacity

    second = max(
        (
            size
            for size in sizes
            if size <= capacity - largest and item_counts[size] > (size == largest)
        ),
        default=0,
    )
    if second and not can_fit(3, larger_than=0) and not can_fit(2, larger_than=second):
        return largest, second
    return None


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return bins that belong to some optimal packing (Martello and Toth, 1990) and the remaining item counts.

    Removing items only removes alternatives, so a dominant set can be reused until its items run out.
    """
    item_counts = +Counter(histogram)
    fixed_patterns = []
    changed = True
    while changed:
        changed = False
        for size in sorted(item_counts, reverse=True):
            while item_counts[size]:
                item_counts[size] -= 1
                dominant_subset = _find_dominant_subset(item_counts, capacity - size)
                item_counts[size] += 1
                if dominant_subset is None:
                    break
                counts_per_bin = Counter((size, *dominant_subset))
                bin_count = min(
                    item_counts[item_size] // count
                    for item_size, count in counts_per_bin.items()
                )
                item_counts.subtract(
                    {
                        item_size: count * bin_count
                        for item_size, count in counts_per_bin.items()
                    }
                )
                fixed_patterns.append(((size, *dominant_subset), bin_count))
                changed = True
    return fixed_patterns, +item_counts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin it fits in. Identical bins are filled in one step."""
    patterns_by_free_space: dict[int, list[BinPattern]] = defaultdict(list)
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = next(
                (
                    space
                    for space in range(size, capacity)
                    if patterns_by_free_space[space]
                ),
                capacity,
            )
            contents, bin_count = (
                patterns_by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            items_per_bin = min(free_space // size, remaining)
            filled_count = min(bin_count, remaining // items_per_bin)
            patterns_by_free_space[free_space - items_per_bin * size].append(
                (contents + (size,) * items_per_bin, filled_count)
            )
            if contents and filled_count < bin_count:
                patterns_by_free_space[free_space].append(
                    (contents, bin_count - filled_count)
                )
            remaining -= filled_count * items_per_bin
    return [
        pattern
        for space in sorted(patterns_by_free_space)
        for pattern in patterns_by_free_space[space]
    ]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly the items in `histogram`. Sizes must be from 1 to `capacity`."""
    fixed_patterns, remaining_counts = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)
