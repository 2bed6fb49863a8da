"""A directed graph over vectors whose greedy search finds near neighbours.

Vectors enter in batches. A search over the graph so far proposes neighbours for each; robust
pruning keeps a proposal only if no kept neighbour is much nearer to it, so the few edges of a
vector point in different directions. Cosine is the measure of nearness throughout.
"""

from __future__ import annotations

import numpy as np

EDGES = 32
#: Candidates that a search keeps; a wider beam finds more of the true neighbours.
BEAM = 80
#: A proposal is dropped when it is this many times nearer to a kept neighbour than to the vector.
RELAXATION = 1.2
BATCH = 512
#: Random vectors that a search looks at first, and how many of them it follows.
ENTRIES = 256
FIRST = 8


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in single precision; scaled first, so that no length overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


class NeighbourGraph:
    """``edges[i]`` are the neighbours of unit vector ``i``, padded with -1."""

    def __init__(self, units: np.ndarray, edges: np.ndarray | None = None):
        self.units = units
        self.entries = np.random.default_rng(3).permutation(len(units))[:ENTRIES]
        if edges is not None:
            self.edges = edges
            return
        count, random = len(units), np.random.default_rng(5)
        self.edges = np.full((count, EDGES), -1, np.int32)
        if count > 1:
            first = min(EDGES // 2, count - 1)
            steps = random.integers(1, count, (count, first))
            self.edges[:, :first] = (np.arange(count)[:, None] + steps) % count
            order = random.permutation(count)
            for at in range(0, count, BATCH):
                self._insert(order[at : at + BATCH])

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each unit query, nearest first (-1: none), and their cosines."""
        rows = np.arange(len(queries))
        ids = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        seen = np.ones((len(queries), beam), bool)
        # Searches begin at the nearest of some random vectors, so that no dense cluster holds them all.
        entries = queries @ self.units[self.entries].T
        first = np.argsort(-entries, axis=1, kind="stable")[:, : min(FIRST, beam)]
        width = first.shape[1]
        ids[:, :width], near[:, :width], seen[:, :width] = self.entries[first], np.take_along_axis(entries, first, 1), False
        while len(rows):
            # The nearest candidate that wasn't followed yet, for every query that still has one.
            best = np.argmax(np.where(seen[rows], -np.inf, near[rows]), axis=1)
            rows, best = rows[~seen[rows, best]], best[~seen[rows, best]]
            seen[rows, best] = True
            found = self.edges[ids[rows, best]].astype(np.int64)
            cosines = np.einsum("qed,qd->qe", self.units[found], queries[rows])
            known = (found < 0) | (found[:, :, None] == ids[rows][:, None, :]).any(axis=2)
            cosines[known] = -np.inf
            pool, pool_near = np.hstack([ids[rows], found]), np.hstack([near[rows], cosines])
            pool_seen = np.hstack([seen[rows], known])
            keep = np.argpartition(-pool_near, beam - 1, axis=1)[:, :beam]
            ids[rows], near[rows] = np.take_along_axis(pool, keep, 1), np.take_along_axis(pool_near, keep, 1)
            seen[rows] = np.take_along_axis(pool_seen, keep, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        ids[np.isneginf(near)] = -1
        return ids, near

    def _insert(self, rows: np.ndarray) -> None:
        found, _ = self.search(self.units[rows])
        self.edges[rows] = self._prune(rows, np.hstack([found, self.edges[rows]]))
        # The new neighbours learn of these vectors; each takes in as many as it has edges at once.
        targets, sources = self.edges[rows].ravel(), np.repeat(rows, EDGES)
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        nearness = np.einsum("ed,ed->e", self.units[sources], self.units[targets])
        order = np.lexsort((-nearness, targets))
        sources, targets = sources[order], targets[order]
        unique, first = np.unique(targets, return_index=True)
        turn = np.arange(len(targets)) - np.repeat(first, np.diff(np.append(first, len(targets))))
        keep = turn < EDGES
        incoming = np.full((len(unique), EDGES), -1, np.int64)
        incoming[np.searchsorted(unique, targets[keep]), turn[keep]] = sources[keep]
        for at in range(0, len(unique), BATCH):
            part = slice(at, at + BATCH)
            self.edges[unique[part]] = self._prune(unique[part], np.hstack([self.edges[unique[part]], incoming[part]]))

    def _prune(self, rows: np.ndarray, proposals: np.ndarray) -> np.ndarray:
        """At most EDGES of the ``proposals`` of each row, nearest first, none close to another."""
        units = self.units[proposals]
        distance = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("rpd,rd->rp", units, self.units[rows])))
        distance[(proposals < 0) | (proposals == rows[:, None])] = np.inf
        between = np.sqrt(np.maximum(0, 2 - 2 * units @ units.transpose(0, 2, 1)))
        kept, every = np.full((len(rows), EDGES), -1, np.int32), np.arange(len(rows))
        for edge in range(EDGES):
            best = distance.argmin(axis=1)
            open_rows = np.isfinite(distance[every, best])
            if not open_rows.any():
                break
            kept[open_rows, edge] = proposals[every, best][open_rows]
            distance[RELAXATION * between[every, best] <= distance] = np.inf
            distance[every, best] = np.inf
        return kept
