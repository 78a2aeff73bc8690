"""Logistic regression with FTRL-Proximal (McMahan et al., "Ad Click Prediction", KDD 2013).

Per-coordinate learning rates decay as squared gradients accumulate, so rare features keep learning
after common ones have converged. L1 regularisation holds a weight at exactly zero until its
accumulated gradient exceeds a threshold, so the model stays sparse even with millions of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """Convert log-odds to a probability without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL update rule over ``z`` (adjusted gradient sums) and ``n`` (sums of squared gradients).

    Attributes:
        alpha: With ``beta``, sets the per-coordinate learning rate ``alpha / (beta + sqrt(n))``.
        l1: L1 regularisation strength. A weight stays zero while ``abs(z) <= l1``.
        l2: L2 regularisation strength.
        positive_weight: Class weight for examples of the minority class (label 1).
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 20.0
    l2: float = 0.1
    positive_weight: float = 3.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the model weights from the optimizer state."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place from one sparse example. Feature indices must be distinct."""
        z, n = state
        old_z, old_n = z[indices], n[indices]
        weights = self.weights(old_z, old_n)
        error = float(sigmoid((weights * values).sum()) - label)
        gradient = error * (self.positive_weight if label else 1) * values
        n[indices] = new_n = old_n + gradient * gradient
        z[indices] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
