"""FTRL-proximal logistic regression (McMahan et al., 2013) over sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is the sum of squared
    gradients. A weight stays exactly zero until its accumulated gradient exceeds ``l1`` in magnitude.
    With ``non_negative``, features can only raise a score, so a text cannot evade the classifier by
    being padded with benign words.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    non_negative: bool = True


class FtrlLearner:
    """An online learner over a fixed number of features, with an unregularized intercept."""

    def __init__(self, size: int, settings: FtrlSettings) -> None:
        self._settings = settings
        self._intercept_slot = size
        self._z = np.zeros(size + 1, np.float32)
        self._n = np.zeros(size + 1, np.float32)

    def learn(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        label: bool,
        sample_weight: float = 1.0,
    ) -> None:
        """Update the model with one example. Its feature indices must be distinct."""
        indices = np.append(indices, self._intercept_slot)
        values = np.append(values, 1.0)
        z, n = self._z[indices], self._n[indices]
        weights = self._weights(z, n)
        gradient = sample_weight * (logistic((weights * values).sum()) - label) * values
        new_n = n + gradient**2
        self._z[indices] = (
            z
            + gradient
            - weights * (np.sqrt(new_n) - np.sqrt(n)) / self._settings.alpha
        )
        self._n[indices] = new_n

    def solution(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the non-zero weights. The intercept comes last, with index ``size``."""
        z, l1 = self._z[:-1], self._settings.l1
        indices = np.append(np.flatnonzero((z < -l1) | (z > l1)), self._intercept_slot)
        weights = self._weights(self._z[indices], self._n[indices])
        is_active = (weights != 0) | (indices == self._intercept_slot)
        return indices[is_active], weights[is_active].astype(np.float64)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights in closed form, treating the last coordinate as the intercept."""
        settings = self._settings
        numerator = (
            np.clip(z, -settings.l1, None if settings.non_negative else settings.l1) - z
        )
        numerator[-1] = -z[-1]
        denominator = (settings.beta + np.sqrt(n)) / settings.alpha
        denominator[:-1] += settings.l2
        return numerator / denominator


def logistic(margin: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
