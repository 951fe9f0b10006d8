"""Best-fit-decreasing packing of integer sizes into bins of one capacity."""

from __future__ import annotations

import numpy as np


class FreeSpace:
    """Open bins by free space, in a segment tree over the possible amounts.

    A node counts the open bins whose free space lies in its range, so the
    fullest bin that still takes an item is found in logarithmic time.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, item: int) -> None:
        self.bins[free].append(item)
        node = free + self.leaves
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the bin with the least free space of ``size`` or more: (free space, bin)."""
        count, node = self.count, size + self.leaves
        if not count[node]:
            # Up to the first ancestor with bins to the right, then down to the leftmost of them.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        free = node - self.leaves
        while node:
            count[node] -= 1
            node >>= 1
        return free, self.bins[free].pop()


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item; every size is 1 to ``capacity``.

    Items go from the largest to the smallest, equal ones in input order,
    each into the fullest bin that takes it.
    """
    bins = np.zeros(len(sizes), dtype=np.int64)
    offsets = np.zeros(len(sizes), dtype=np.int64)
    space, opened = FreeSpace(capacity), 0
    for item in np.argsort(-np.asarray(sizes, dtype=np.int64), kind="stable").tolist():
        size = int(sizes[item])
        found = space.take(size)
        if found is None:
            free, bin_no = capacity, opened
            opened += 1
        else:
            free, bin_no = found
        bins[item], offsets[item] = bin_no, capacity - free
        if free > size:
            space.add(free - size, bin_no)
    return bins, offsets
