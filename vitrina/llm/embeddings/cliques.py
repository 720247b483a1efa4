"""Detect near-duplicate cliques too large for a tile, so they can skip pairwise comparison.

Vectors within half the threshold angle of a centroid are all within that angle of each other. This
is only an optimization: vectors outside every clique are compared as usual, so no link depends on
the choice of centroids.
"""

from __future__ import annotations

import math

import numpy as np

from vitrina.llm.embeddings.codes import normalize_rows

NO_CLIQUE = -1

_MIN_SAMPLED_MEMBERS = 5
# Prevents rounding errors from admitting vectors just outside the half angle.
_MARGIN = 1e-9


class CliqueIndex:
    """Centroids of the clusters with at least ``min_members`` in a ``sample`` of unit vectors."""

    def __init__(self, sample: np.ndarray, threshold: float, min_members: float):
        self._nearest_allowed = math.cos(math.acos(threshold) / 2) + _MARGIN
        self._centres = _centres(
            sample, threshold, max(_MIN_SAMPLED_MEMBERS, min_members)
        )

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the clique id of each unit vector, or ``NO_CLIQUE`` if it has none."""
        if not self._centres:
            return np.full(len(unit_vectors), NO_CLIQUE)
        cosines = unit_vectors @ np.array(self._centres).T
        is_member = cosines.max(axis=1) >= self._nearest_allowed
        return np.where(is_member, cosines.argmax(axis=1), NO_CLIQUE)


def _centres(
    unit_vectors: np.ndarray, threshold: float, min_members: float
) -> list[np.ndarray]:
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    unassigned = np.ones(len(unit_vectors), dtype=bool)
    centroids = []
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        members = adjacency[row] & unassigned
        if unassigned[row] and members.sum() >= min_members:
            centroids.append(
                normalize_rows(unit_vectors[members].mean(axis=0, keepdims=True))[0]
            )
            unassigned &= ~members
    return centroids
