"""A tree of set signatures that finds similar sets without comparing every pair.

Leaves are sets; every node keeps the OR of the token bitmaps below it and their range of sizes. Two
nodes are followed together from the root. A pair of nodes is left out when even the largest overlap
that their bitmaps allow, or their size ranges, rule out a similar pair below.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: Bitmaps have at least this many bits per token of a median set, within the limits.
BITS_PER_TOKEN = 4
BITMAP_BITS = (256, 1 << 15)


class Links:
    """Disjoint sets of positions."""

    def __init__(self, count: int):
        self.parent = np.arange(count)

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = sorted((self.root(x), self.root(y)))
        self.parent[y] = x

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return self.parent
            self.parent = up


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection size >= percent * union size, for sorted distinct tokens."""
    if len(x) > len(y):
        x, y = y, x
    if not len(x) or 100 * len(x) < percent * len(y):
        return False
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    shared = int(np.count_nonzero(y[at] == x))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


class SignatureTree:
    """``levels[0]`` are the sets in the order of their smallest token; the last level has one node."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        sizes = np.array([len(s) for s in sets], np.int64)
        wanted = BITS_PER_TOKEN * max(1, int(np.median(sizes)))
        bits = int(min(BITMAP_BITS[1], max(BITMAP_BITS[0], 1 << (wanted - 1).bit_length())))
        self.order = np.lexsort((sizes, [s[0] if len(s) else 0 for s in sets]))
        bitmaps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, at in enumerate(self.order):
            where = sets[at] & np.uint64(bits - 1)
            np.bitwise_or.at(bitmaps[row], (where >> np.uint64(6)).astype(np.int64), np.uint64(1) << (where & np.uint64(63)))
        sizes = sizes[self.order]
        # Tokens beyond one per bit: so many more may be shared than the bitmaps show.
        extra = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, extra)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, low, high, extra = self.levels[-1]
            starts = np.arange(0, len(bitmaps), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bitmaps, starts),
                    np.minimum.reduceat(low, starts),
                    np.maximum.reduceat(high, starts),
                    np.maximum.reduceat(extra, starts),
                )
            )

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may hold a similar pair."""
        bitmaps, low, high, extra = self.levels[level]
        keep = np.zeros(len(a), bool)
        step = max(1, (1 << 22) // bitmaps.shape[1])
        for at in range(0, len(a), step):
            x, y = a[at : at + step], b[at : at + step]
            overlap = np.bitwise_count(bitmaps[x] & bitmaps[y]).sum(axis=1, dtype=np.int64) + np.minimum(extra[x], extra[y])
            overlap = np.minimum(overlap, np.minimum(high[x], high[y]))
            # 100 i >= p (x + y - i) needs i >= p (x + y) / (100 + p); sizes may differ by p % at most.
            enough = (100 + percent) * overlap >= percent * (low[x] + low[y])
            sizes = (100 * high[x] >= percent * low[y]) & (100 * high[y] >= percent * low[x])
            keep[at : at + step] = enough & sizes
        return keep

    def link(self, links: Links, percent: int) -> None:
        """Join all similar sets in ``links``; pairs that are already joined aren't compared."""
        for x, y in zip(self.order, self.order[1:], strict=False):
            if links.root(x) != links.root(y) and similar(self.sets[x], self.sets[y], percent):
                links.join(x, y)
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            group = self._groups(level, links)
            alike = (group[a] >= 0) & (group[a] == group[b])
            a, b = a[~alike], b[~alike]
            keep = self._possible(level, a, b, percent)
            a, b = self._children(level - 1, a[keep], b[keep])
        keep = (a < b) & (links.roots()[self.order[a]] != links.roots()[self.order[b]])
        a, b = a[keep], b[keep]
        keep = self._possible(0, a, b, percent)
        a, b = self.order[a[keep]], self.order[b[keep]]
        while len(a):
            # A few pairs at a time: each link found spares the comparisons within what it joins.
            for x, y in zip(a[:256], b[:256], strict=True):
                if links.root(x) != links.root(y) and similar(self.sets[x], self.sets[y], percent):
                    links.join(x, y)
            a, b = a[256:], b[256:]
            roots = links.roots()
            apart = roots[a] != roots[b]
            a, b = a[apart], b[apart]

    def _groups(self, level: int, links: Links) -> np.ndarray:
        """The group of each node whose sets are all joined already, else -1."""
        group = links.roots()[self.order]
        for _ in range(level):
            starts = np.arange(0, len(group), FANOUT)
            low, high = np.minimum.reduceat(group, starts), np.maximum.reduceat(group, starts)
            group = np.where(low == high, low, -1)
        return group

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.levels[level][0])
        i, j = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
        a = (a[:, None] * FANOUT + i).ravel()
        b = (b[:, None] * FANOUT + j).ravel()
        keep = (a <= b) & (b < count)
        return a[keep], b[keep]
