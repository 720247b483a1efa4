"""A minimal perfect hash of 128-bit digests, built level by level.

At each level, digests that hash to a collision-free bucket get the next free slots, and colliding
digests are retried at the next level (Limasset et al., "Fast and scalable minimal perfect hashing
for massive key sets", 2017).
"""

from __future__ import annotations

import numpy as np

from vitrina.llm.tasks import mix64

ABSENT = -1

_CELLS_PER_DIGEST = 2


class PerfectHash:
    """Maps each distinct digest (a row of two 64-bit halves) to a slot from 0 to ``size - 1``."""

    def __init__(self, digests: np.ndarray):
        pending = _deduplicate_digests(digests)
        self.size = len(pending)
        self.digests = pending[:0]
        self._levels: list[np.ndarray] = []
        while len(pending):
            n_buckets = _CELLS_PER_DIGEST * len(pending)
            buckets = _hash_to_cells(pending, len(self._levels), n_buckets)
            is_singleton = np.bincount(buckets, minlength=n_buckets) == 1
            ranks = len(self.digests) + np.cumsum(is_singleton) - 1
            self._levels.append(np.where(is_singleton, ranks, ABSENT))
            assigned = is_singleton[buckets]
            self.digests = np.concatenate(
                [self.digests, pending[assigned][np.argsort(buckets[assigned])]]
            )
            pending = pending[~assigned]

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, verified against the stored digest, or ``ABSENT``."""
        slots = np.full(len(digests), ABSENT)
        for level_index, level in enumerate(self._levels):
            unresolved = np.flatnonzero(slots == ABSENT)
            slots[unresolved] = level[
                _hash_to_cells(digests[unresolved], level_index, len(level))
            ]
        resolved = np.flatnonzero(slots != ABSENT)
        slots[
            resolved[(self.digests[slots[resolved]] != digests[resolved]).any(axis=1)]
        ] = ABSENT
        return slots


def _deduplicate_digests(digests: np.ndarray) -> np.ndarray:
    sorted_digests = digests[np.lexsort(digests.T)]
    is_first = np.ones(len(sorted_digests), dtype=bool)
    is_first[1:] = (sorted_digests[1:] != sorted_digests[:-1]).any(axis=1)
    return sorted_digests[is_first]


def _hash_to_cells(digests: np.ndarray, level: int, n_buckets: int) -> np.ndarray:
    high, low = digests.astype(np.uint64).T
    return (mix64(mix64(high + level) ^ low) % n_buckets).astype(np.intp)
