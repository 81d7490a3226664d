"""Sparse multinomial logistic regression with probability calibration.

Training is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Calibration is temperature scaling (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


class Example(NamedTuple):
    """A sparse feature vector and its class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimizer with an elastic-net penalty.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. A weight
    is exactly zero as long as the magnitude of its accumulated gradient is at most `l1`.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 3
    seed: int = 0

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train on `examples` and return weights of shape `(num_features, num_classes)`."""
        z, grad_norm = np.zeros((2, num_features, num_classes), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices, values, label = examples[i]
                old_z = z.take(indices, axis=0)
                old_norm = grad_norm.take(indices, axis=0)
                weights = self._weights(old_z, old_norm)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                grad_norm[indices] = new_norm = np.sqrt(old_norm**2 + gradient**2)
                z[indices] = (
                    old_z + gradient - (new_norm - old_norm) / self.alpha * weights
                )
        return self._weights(z, grad_norm)

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature minimising cross-entropy on held-out rows, or 1 if there are none.

    Labels are smoothed as if one extra row had been misclassified. Otherwise, a perfectly
    classified set would drive the temperature to zero and every prediction's probability to 1.
    """
    if not len(labels):
        return 1.0
    num_classes = logits.shape[1]
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return -np.sum(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        )

    return float(min(_TEMPERATURES, key=loss))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert one row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
