"""Cross-polytope LSH: hash vectors into balanced buckets, with enough bands for a target recall.

A vector's bucket is the random direction nearest to it after centering. Real embeddings often lie
in a narrow cone, so without centering they would all hash to a few buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from vitrina.llm.embeddings.codes import normalize_rows

# Bucket keys that need more bits than this concatenate the hashes of several projections.
_BITS_PER_AXIS_SET = 9
_CALIBRATION_PAIRS = 8192


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """LSH model in which each band is a list of projection matrices that define a bucket key."""

    centre: np.ndarray
    bands: list[list[np.ndarray]]

    @classmethod
    def for_recall(
        cls,
        sample: np.ndarray,
        centroid: np.ndarray,
        n_blocks: float,
        threshold: float,
        recall: float,
        seed: int,
    ) -> CrossPolytopeLsh:
        """Fit a model with about four buckets per block and enough bands to reach ``recall``.

        Recall is measured on synthetic neighbors of the unit vectors in ``sample``, generated with
        a cosine similarity of exactly ``threshold``. Falls back to a single bucket if comparing all
        blocks is cheaper.
        """
        rng = np.random.default_rng([seed, len(centroid), 1])
        n_bits = int(4 * n_blocks).bit_length()
        bit_groups = np.array_split(
            range(n_bits), -(-n_bits // _BITS_PER_AXIS_SET) or 1
        )
        if n_blocks > 2 and len(centroid) > 1:
            anchors = sample[np.arange(_CALIBRATION_PAIRS) % len(sample)]
            missed = (
                np.stack([anchors, _sample_at_cosine(anchors, threshold, rng)])
                - centroid
            )
            bands = []
            while len(bands) < n_blocks:
                shapes = ((1 << len(bits) - 1, len(centroid)) for bits in bit_groups)
                bands.append(
                    [normalize_rows(rng.standard_normal(shape)).T for shape in shapes]
                )
                missed = missed[
                    :,
                    _hash_band(missed[0], bands[-1])
                    != _hash_band(missed[1], bands[-1]),
                ]
                if missed.shape[1] <= (1 - recall) * _CALIBRATION_PAIRS:
                    return cls(centroid, bands)
        return cls(centroid, [[]])

    def of(self, unit_vectors: np.ndarray, band: int) -> np.ndarray:
        """Return the bucket key of each unit vector in the given band."""
        return _hash_band(unit_vectors - self.centre, self.bands[band])


def _hash_band(residuals: np.ndarray, band: list[np.ndarray]) -> np.ndarray:
    keys = np.zeros(len(residuals), np.int64)
    for axes in band:
        projections = residuals @ axes
        nearest = np.abs(projections).argmax(axis=1)
        keys = 2 * (keys * axes.shape[1] + nearest) + (
            projections[range(len(keys)), nearest] > 0
        )
    return keys


def _sample_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
