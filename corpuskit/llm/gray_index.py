"""A hierarchical index over 64-bit fingerprints in Gray order.

Sorted by Gray rank, neighbouring fingerprints differ in few bits, so runs of
them agree on many positions. Each run becomes a node that stores the agreed bits
as a mask and a pattern; agreed bits that an upper node already holds are left
out below it. A search walks down from the top, adds up the differences between
the query and the patterns, and drops a whole group as soon as the sum exceeds
the allowed distance.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 16
#: Queries walked down together, which bounds the memory of a search.
QUERIES_AT_ONCE = 2048


class GrayTree:
    """The index over items given, in Gray order, by the AND and the OR of the
    fingerprints that each stands for (both the fingerprint itself for one)."""

    def __init__(self, all_and: np.ndarray, any_or: np.ndarray):
        self.sizes, levels = [], []
        while True:
            self.sizes.append(len(all_and))
            levels.append((all_and, ~(all_and ^ any_or)))
            if len(all_and) <= FAN_OUT:
                break
            starts = np.arange(0, len(all_and), FAN_OUT)
            all_and, any_or = np.bitwise_and.reduceat(all_and, starts), np.bitwise_or.reduceat(any_or, starts)
        self.levels = []
        for k, (pattern, mask) in enumerate(levels):
            if k + 1 < len(levels):
                mask = mask & ~np.repeat(levels[k + 1][1], FAN_OUT)[: len(mask)]
            self.levels.append((pattern, mask))

    def search(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """(query position, item position) wherever the agreed bits of an item
        differ from the query in at most ``distance`` places."""
        found = [self._walk(queries[i : i + QUERIES_AT_ONCE], distance, i) for i in range(0, len(queries), QUERIES_AT_ONCE)]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([q for q, _ in found]), np.concatenate([n for _, n in found])

    def _walk(self, queries: np.ndarray, distance: int, first: int) -> tuple[np.ndarray, np.ndarray]:
        top = self.sizes[-1]
        q, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differ = np.zeros(len(q), np.uint8)
        for k in range(len(self.levels) - 1, -1, -1):
            pattern, mask = self.levels[k]
            differ = differ + np.bitwise_count((queries[q] ^ pattern[node]) & mask[node])
            near = differ <= distance
            q, node, differ = q[near], node[near], differ[near]
            if k:
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                q, differ = np.repeat(q, FAN_OUT), np.repeat(differ, FAN_OUT)
                real = node < self.sizes[k - 1]
                q, node, differ = q[real], node[real], differ[real]
        return q + first, node


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each unsigned 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 linked by the pairs (a, b): the smallest node reachable from each."""
    root = np.arange(n)
    while True:
        new = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
