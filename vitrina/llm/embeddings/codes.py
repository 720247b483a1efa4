"""Quantize unit vectors into compact codes for unbiased inner product estimation.

Each vector's residual from the data centroid is randomly rotated and stored as sign bits plus a
correction factor: the cosine between the residual and its own code. Its inner product with another
residual is estimated as the code's inner product divided by that factor, which also bounds the
estimation error. The other residual is quantized to four bits per component (Gao and Long,
"RaBitQ", 2024).
"""

from __future__ import annotations

import math

import numpy as np

_LEVELS = 15
_EPSILON = 1e-9
# Allowance for the error that float32 rounding can add to an estimate.
_ROUNDING_TOLERANCE = 1e-6


def code_dtype(n_dimensions: int) -> np.dtype:
    """Return the structured dtype of a code. Rotation pads vectors to a multiple of 64 dimensions.

    ``length`` is the norm of the residual, and ``central`` is the centroid correction term that the
    vector contributes to an inner product.
    """
    padded_dim = _padded_dimensions(n_dimensions)
    scalars = (
        (name, "<f4") for name in ("factor", "lowest", "step", "length", "central")
    )
    return np.dtype(
        [
            ("signs", "u1", (padded_dim // 8,)),
            ("levels", "u1", (padded_dim // 2,)),
            *scalars,
        ]
    )


class Encoder:
    """RaBitQ encoder that uses a random rotation around ``centroid``, determined by ``seed``."""

    def __init__(self, centroid: np.ndarray, seed: int):
        rng = np.random.default_rng([seed, len(centroid)])
        padded_dim = _padded_dimensions(len(centroid))
        self._centre = centroid
        self._rotation = np.linalg.qr(rng.standard_normal((padded_dim, len(centroid))))[
            0
        ].T
        self._dither = rng.random(padded_dim)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(unit_vectors), code_dtype(len(self._centre)))
        codes["central"] = (unit_vectors - self._centre / 2) @ self._centre
        codes["length"] = norms = np.linalg.norm(unit_vectors - self._centre, axis=1)
        residuals = np.where(
            norms[:, None] > _EPSILON, unit_vectors - self._centre, unit_vectors
        )
        rotated = normalize_rows(residuals) @ self._rotation
        codes["signs"] = np.packbits(rotated > 0, axis=1)
        codes["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])

        # Stochastic rounding keeps the four-bit quantization unbiased.
        codes["lowest"] = lowest = rotated.min(axis=1)
        codes["step"] = step = (
            np.maximum(rotated.max(axis=1) - lowest, _EPSILON) / _LEVELS
        )
        levels = ((rotated - lowest[:, None]) / step[:, None] + self._dither).astype(
            np.uint8
        )
        codes["levels"] = levels[:, ::2] << 4 | levels[:, 1::2]
        return codes


def estimate_inner_products(
    stored: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated inner product and standard error for each (stored, query) code pair."""
    signs = np.unpackbits(stored["signs"], axis=1).astype(np.float32) * 2 - 1
    padded_dim = signs.shape[1]
    levels = np.stack([queries["levels"] >> 4, queries["levels"] & _LEVELS], axis=2)
    dequantized = (
        levels.reshape(-1, padded_dim) * queries["step"][:, None]
        + queries["lowest"][:, None]
    )
    factor = stored["factor"][:, None]
    scale = (stored["length"] / stored["factor"])[:, None]
    products = (signs * (scale / math.sqrt(padded_dim))) @ (
        dequantized.T * queries["length"]
    )
    variance = (
        np.maximum(1 - factor**2, 0) / (padded_dim - 1) + queries["step"] ** 2 / 4
    )
    std_errors = np.sqrt(variance) * scale * queries["length"] + _ROUNDING_TOLERANCE
    return products + stored["central"][:, None] + queries["central"], std_errors


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero ``vectors`` in float64, rescaling to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _padded_dimensions(n_dimensions: int) -> int:
    return -(-n_dimensions // 64) * 64
