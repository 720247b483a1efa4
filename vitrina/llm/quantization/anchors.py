"""Metric trees over integer points, built middle-out from anchors.

About sqrt(n) of the n points become anchors. Their nodes are merged bottom-up, and each is split
recursively in the same way. A search prunes the candidate codebook entries as it descends the tree,
and stops at a node once a single candidate remains (Moore, "The anchors hierarchy: using the
triangle inequality to survive high dimensional data", 2000).
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np

LEAF_POINTS = 64

_NO_CHILD = -1
# Prune an entry only when the margin exceeds floating-point rounding error.
_DISTANCE_TOLERANCE = 1e-9


class CodebookEntries:
    """The integer ``values`` of one codebook, with their pairwise distances."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.places = values.astype(np.float64)
        self.squares = _squared_norms(self.places)
        self.gaps = np.stack(
            [_euclidean_distances(self.places, centroid) for centroid in self.places]
        )
        # Deduplicate entries, since only the first occurrence can ever be chosen.
        self.distinct = np.sort(np.unique(values, axis=0, return_index=True)[1])

    def within_reach(
        self, candidates: np.ndarray, pivot: np.ndarray, radius: float
    ) -> np.ndarray:
        """Prune ``candidates`` that cannot be the nearest entry to any point in the given ball."""
        squared_norms = self.squares.take(candidates)
        # Squared distances to the pivot, omitting the constant squared norm of the pivot.
        scores = squared_norms - self.places.take(candidates, axis=0) @ (2 * pivot)
        nearest = scores.argmin()
        bound = (
            2
            * radius
            * (1 + _DISTANCE_TOLERANCE)
            * self.gaps[candidates[nearest]].take(candidates)
        )
        tolerance = _DISTANCE_TOLERANCE * (
            squared_norms + (squared_norms[nearest] + pivot @ pivot)
        )
        return candidates[scores - scores[nearest] <= bound + tolerance]


@dataclass(frozen=True)
class BallTree:
    """A ball tree stored in flat arrays, with the root node last.

    ``starts`` and ``counts`` give each node's slice of ``points``, and ``order`` maps each point to
    its input index. A node's pivot is the mean of its points, derived from the cached ``sums``.
    """

    points: np.ndarray
    order: np.ndarray
    children: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, leaf_points: int = LEAF_POINTS) -> BallTree:
        coords = points.astype(np.float64)
        children: list[tuple[int, int]] = []
        node_rows: list[np.ndarray] = []

        def add_node(
            rows: np.ndarray, left: int = _NO_CHILD, right: int = _NO_CHILD
        ) -> int:
            children.append((left, right))
            node_rows.append(rows)
            return len(node_rows) - 1

        def build_subtree(rows: np.ndarray) -> int:
            n_anchors = min(isqrt(len(rows)) + 1, (len(rows) - 1) // leaf_points + 1)
            groups = (
                _partition_by_anchor(coords[rows], n_anchors) if n_anchors > 1 else []
            )
            if len(groups) < 2:
                return add_node(rows)
            nodes = [build_subtree(rows[group]) for group in groups]
            for target, source in _iter_merge_pairs(
                [coords[rows[group]] for group in groups]
            ):
                left, right = nodes[target], nodes[source]
                nodes[target] = add_node(
                    np.concatenate([node_rows[left], node_rows[right]]), left, right
                )
            return len(node_rows) - 1

        order = node_rows[build_subtree(np.arange(len(points)))]
        points, coords = points[order], coords[order]
        starts = np.argsort(order)[[rows[0] for rows in node_rows]]
        counts = np.array([len(rows) for rows in node_rows])
        ends = starts + counts
        prefix_sums = np.insert(points.cumsum(axis=0), 0, 0, axis=0)
        sums = prefix_sums[ends] - prefix_sums[starts]
        nodes = zip(starts, ends, sums / counts[:, None])
        radii = [
            _euclidean_distances(coords[start:end], pivot).max()
            for start, end, pivot in nodes
        ]
        return cls(
            points, order, np.array(children), starts, counts, sums, np.array(radii)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        arrays = np.load(io.BytesIO(data)).items()
        return cls(
            **{
                name: array.astype(np.result_type(array, np.int64))
                for name, array in arrays
            }
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **{name: _downcast_integers(array) for name, array in vars(self).items()},
        )
        return buffer.getvalue()

    def owners(self, entries: CodebookEntries) -> Iterator[tuple[int, np.ndarray]]:
        """Yield nodes that partition the points, each with its candidate nearest entries.

        Each yielded node either has a single candidate or is a leaf.
        """
        pivots = self.sums / self.counts[:, None]
        children = self.children.tolist()
        stack = [(len(children) - 1, entries.distinct)]
        while stack:
            node, candidates = stack.pop()
            candidates = entries.within_reach(
                candidates, pivots[node], self.radii[node]
            )
            if len(candidates) == 1 or _NO_CHILD in children[node]:
                yield node, candidates
            else:
                stack += [(child, candidates) for child in children[node]]

    def assign(self, entries: CodebookEntries) -> np.ndarray:
        """Return the index of each point's nearest entry, in input order."""
        assignments = np.empty(len(self.points), np.int64)
        for node, nearest in self._nearest(entries):
            assignments[self.order[self._rows(node)]] = nearest
        return assignments

    def totals(self, entries: CodebookEntries) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each entry."""
        counts = np.zeros(len(entries.values), np.int64)
        sums = np.zeros_like(entries.values)
        for node, nearest in self._nearest(entries):
            if len(nearest) == 1:
                counts[nearest] += self.counts[node]
                sums[nearest] += self.sums[node]
            else:
                np.add.at(counts, nearest, 1)
                np.add.at(sums, nearest, self.points[self._rows(node)])
        return counts, sums

    def _nearest(self, entries: CodebookEntries) -> Iterator[tuple[int, np.ndarray]]:
        """Yield nodes with their only candidate or each point's exact nearest (first on ties)."""
        points, values = to_exact_dtype(self.points, entries.values)
        squared_norms = (values * values).sum(axis=1)
        doubled = 2 * values
        for node, candidates in self.owners(entries):
            if len(candidates) > 1:
                dot_products = (
                    points[self._rows(node)] @ doubled.take(candidates, axis=0).T
                )
                candidates = candidates[
                    (squared_norms.take(candidates) - dot_products).argmin(axis=1)
                ]
            yield node, candidates

    def _rows(self, node: int) -> slice:
        return slice(self.starts[node], self.starts[node] + self.counts[node])


def to_exact_dtype(*arrays: np.ndarray) -> list[np.ndarray]:
    """Cast integer arrays to float64 if squared distances stay exact, otherwise to Python ints."""
    max_abs = max(int(np.abs(array).max()) for array in arrays)
    fits_float64 = arrays[0].shape[-1] * (2 * max_abs) ** 2 < 2**53
    return [array.astype(np.float64 if fits_float64 else object) for array in arrays]


def _partition_by_anchor(points: np.ndarray, n_anchors: int) -> list[np.ndarray]:
    """Group point indices by nearest anchor, choosing anchors by farthest-first traversal.

    A point whose distance to its anchor is at most half the distance from that anchor to the new
    one cannot be reassigned, so its distance to the new anchor is not computed.
    """
    anchors = [0]
    assignments = np.zeros(len(points), np.intp)
    distances = _euclidean_distances(points, points[0])
    while len(anchors) < n_anchors and distances.max() > 0:
        farthest = distances.argmax()
        anchor_distances = _euclidean_distances(points[anchors], points[farthest])
        candidates = np.flatnonzero(2 * distances > anchor_distances[assignments])
        new_distances = _euclidean_distances(
            points.take(candidates, axis=0), points[farthest]
        )
        is_closer = new_distances < distances[candidates]
        assignments[candidates[is_closer]], distances[candidates[is_closer]] = (
            len(anchors),
            new_distances[is_closer],
        )
        anchors.append(farthest)
    return np.split(
        np.argsort(assignments, kind="stable"), np.cumsum(np.bincount(assignments))[:-1]
    )


def _iter_merge_pairs(groups: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Yield (target, source) group indices to merge, greedily minimising the bounding ball."""
    if len(groups) == 2:
        yield 0, 1
        return
    pivots = np.stack([group.mean(axis=0) for group in groups])
    radii = np.array(
        [
            _euclidean_distances(group, pivot).max()
            for group, pivot in zip(groups, pivots)
        ]
    )
    counts = np.array([len(group) for group in groups])
    diameters = (
        np.stack([_euclidean_distances(pivots, pivot) for pivot in pivots])
        + radii
        + radii[:, None]
    )
    np.fill_diagonal(diameters, np.inf)
    for _ in groups[1:]:
        target, source = pair = list(divmod(int(diameters.argmin()), len(groups)))
        yield target, source
        pivot = counts[pair] @ pivots[pair] / counts[pair].sum()
        radii[pair] = (
            _euclidean_distances(pivots[pair], pivot) + radii[pair]
        ).max(), np.inf
        pivots[target], counts[target] = pivot, counts[pair].sum()
        diameters[target] = diameters[:, target] = (
            _euclidean_distances(pivots, pivot) + radii + radii[target]
        )
        diameters[source] = diameters[:, source] = diameters[target, target] = np.inf


def _euclidean_distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - origin))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind != "i":
        return values
    return values.astype(np.min_scalar_type(-int(np.abs(values).max()) - 1))
