"""Cuckoo filters: compact sets of 64-bit hashes that also support removal.

A hash is kept as a 16-bit tag in one of two buckets. Membership can be wrong only
by saying yes to a hash that was never added (about 1 in 8,000). A filter is a list
of tables; when the last one is full, one of twice the size is added.
"""

from __future__ import annotations

import numpy as np

SLOTS, MAX_MOVES = 4, 200
MIX = 0x5BD1E995


def places(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tag (never 0) and the two buckets of each hash."""
    tags = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    first = (hashes & np.uint64(buckets - 1)).astype(np.int64)
    return tags, first, other_bucket(first, tags.astype(np.int64), buckets)


def other_bucket(bucket, tag, buckets: int):
    return bucket ^ (tag * MIX & buckets - 1)


class CuckooFilter:
    def __init__(self, tables: list[bytes] = ()):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables]

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            tags, a, b = places(hashes, len(table))
            found |= ((table[a] == tags[:, None]) | (table[b] == tags[:, None])).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes; one that is added twice has to be removed twice."""
        if not self.tables:
            self._grow(len(hashes))
        for h in hashes:
            while not self._put(self.tables[-1], h):
                self._grow(len(hashes))

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes that were added before."""
        for h in hashes:
            for table in reversed(self.tables):
                (tag,), (a,), (b,) = places(np.array([h], np.uint64), len(table))
                hit = [(x, s) for x in (a, b) for s in np.flatnonzero(table[x] == tag)]
                if hit:
                    table[hit[0]] = 0
                    break

    def _grow(self, expected: int) -> None:
        buckets = 2 * len(self.tables[-1]) if self.tables else 1 << max(2, int(expected / SLOTS / 0.8).bit_length())
        self.tables.append(np.zeros((buckets, SLOTS), np.uint16))

    @staticmethod
    def _put(table: np.ndarray, h: np.uint64) -> bool:
        """Store a tag, moving others to their second bucket; undone if no place is found."""
        (tag,), (a,), (b,) = places(np.array([h], np.uint64), len(table))
        moved: list[tuple[int, int]] = []
        for bucket in (a, b):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = tag
                return True
        bucket = b
        for k in range(MAX_MOVES):
            slot = k % SLOTS
            tag, table[bucket, slot] = table[bucket, slot], tag
            moved.append((bucket, slot))
            bucket = other_bucket(bucket, int(tag), len(table))
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = tag
                return True
        for bucket, slot in reversed(moved):
            tag, table[bucket, slot] = table[bucket, slot], tag
        return False
