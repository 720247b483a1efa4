"""Cumulative-link regression: P(grade > k) = sigmoid(x . weights - thresholds[k]).

All grades share the weights and differ only in their thresholds, which are increasing (McCullagh,
"Regression models for ordinal data", 1980).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.2
_MIN_GAP = 1e-12


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format: non-zero ``values`` with their row and column indexes."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])


@dataclass(frozen=True)
class OrdinalRegression:
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, scores: np.ndarray) -> np.ndarray:
        """Return P(grade > k) for each score (``x . weights``) and each threshold k."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit(
    features: SparseRows, grades: np.ndarray, penalty: float, n_steps: int = 400
) -> OrdinalRegression:
    """Maximise the log-likelihood of ``grades`` minus an L1 ``penalty``, using proximal Adam.

    Thresholds are parameterised as the first threshold and log gaps, which keeps them ordered.
    """
    n_weights = features.shape[1]
    parameters = np.zeros(n_weights + grades.max())
    shrinkage = np.where(np.arange(len(parameters)) < n_weights, penalty, 0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1):
        gradient = _gradient(parameters, features, grades)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * min(1, 2 - 2 * step / (n_steps + 1))
            / np.sqrt(second_moment / (1 - 0.99**step) + 1e-8)
        )
        updated = parameters - step_size * first_moment / (1 - 0.9**step)
        parameters = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * shrinkage, 0
        )
    return _unpack_parameters(parameters, n_weights)


def _unpack_parameters(parameters: np.ndarray, n_weights: int) -> OrdinalRegression:
    increments = np.concatenate(
        [parameters[n_weights : n_weights + 1], np.exp(parameters[n_weights + 1 :])]
    )
    return OrdinalRegression(parameters[:n_weights], np.cumsum(increments))


def _gradient(
    parameters: np.ndarray, features: SparseRows, grades: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood."""
    n_weights = features.shape[1]
    model = _unpack_parameters(parameters, n_weights)
    bounds = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    scores = features.times(model.weights)
    p_at_least = _sigmoid(scores - bounds[grades])
    p_above = _sigmoid(scores - bounds[grades + 1])
    # This term avoids dividing by a probability that may round to zero.
    gap_term = 1 / np.expm1(np.maximum(np.diff(bounds), _MIN_GAP))[grades]
    bounds_grad = np.bincount(grades, 1 - p_at_least + gap_term, len(bounds))
    bounds_grad -= np.bincount(grades + 1, p_above + gap_term, len(bounds))
    threshold_params_grad = np.cumsum(bounds_grad[-2:0:-1])[::-1] * np.append(
        1, np.exp(parameters[n_weights + 1 :])
    )
    return np.concatenate(
        [features.transposed_times(p_at_least + p_above - 1), threshold_params_grad]
    )


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)
