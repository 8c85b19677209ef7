"""NumPy routines for multinomial logistic regression: FTRL updates and temperature scaling."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm.char_ngrams import SparseRows

_TEMPERATURE_RANGE = 0.02, 50.0
_BISECTION_STEPS = 40


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with an elastic-net penalty (McMahan et al., 2013).

    The state is two accumulators per feature and class: `z` for adjusted gradients and `n` for
    squared gradients. A weight is exactly zero while `abs(z) <= l1`.
    """

    learning_rate: float = 0.5
    smoothing: float = 0.05
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        denominator = (self.smoothing + np.sqrt(n)) / self.learning_rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator

    def learn(
        self, z: np.ndarray, n: np.ndarray, rows: SparseRows, labels: np.ndarray
    ) -> None:
        """Run one FTRL step per row, updating `z` and `n` in place for its active features."""
        for (start, end), label in zip(pairwise(rows.bounds), labels, strict=True):
            features = rows.features[start:end]
            values = rows.values[start:end]
            active_z, active_n = z[features], n[features]
            weights = self.weights(active_z, active_n)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            new_n = active_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(active_n)) / self.learning_rate
            z[features], n[features] = active_z + gradient - sigma * weights, new_n


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out rows, or 1 for empty input.

    Targets are Laplace-smoothed so that a small, error-free sample does not make the model
    overconfident. The loss is convex in the inverse temperature, so its gradient can be bisected.
    """
    num_rows, num_classes = logits.shape
    if not num_rows or num_classes < 2:
        return 1.0
    targets = (1 + num_rows * np.eye(num_classes)[labels]) / (num_rows + num_classes)
    low, high = _TEMPERATURE_RANGE
    for _ in range(_BISECTION_STEPS):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return (low * high) ** 0.5
