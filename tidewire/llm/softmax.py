"""Sparse multinomial logistic regression, fitted by follow-the-regularised-leader (McMahan et al., 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with per-coordinate learning rates. ``l1`` and ``l2`` are the elastic-net penalties."""

    rate: float = 0.5
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    min_steps: int = 500

    def fit(
        self,
        vectors: Sequence[SparseVector],
        labels: Sequence[int],
        num_features: int,
        num_classes: int,
    ) -> np.ndarray:
        """Fit a weight per feature and class. Weights whose accumulated gradient is within ``l1`` are exactly zero."""
        z, sum_sq = np.zeros((2, num_features, num_classes), np.float32)
        num_steps = max(self.epochs * len(vectors), self.min_steps)
        for (indices, values), label in islice(cycle(zip(vectors, labels)), num_steps):
            prev_z, prev_sum_sq = z[indices], sum_sq[indices]
            weights = self._leader(prev_z, prev_sum_sq)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            sum_sq[indices] = new_sum_sq = prev_sum_sq + gradient**2
            z[indices] = (
                prev_z
                + gradient
                - (np.sqrt(new_sum_sq) - np.sqrt(prev_sum_sq)) / self.rate * weights
            )
        return self._leader(z, sum_sq)

    def _leader(self, z: np.ndarray, sum_sq: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties.

        ``z`` is the paper's adjusted gradient sum, and ``sum_sq`` is the sum of squared gradients.
        """
        denominator = (self.smoothing + np.sqrt(sum_sq)) / self.rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy on held-out ``logits``.

    Labels are smoothed by Laplace's rule of succession, so that a model with no errors does not become overconfident.
    """
    num_examples, num_classes = logits.shape
    if num_examples == 0 or num_classes == 1:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )
    logits = logits.astype(np.float64) - logits.max(axis=1, keepdims=True)

    def cross_entropy(temperature: float) -> float:
        scaled = logits / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=cross_entropy))
