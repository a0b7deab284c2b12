"""Sparse multinomial logistic regression trained with FTRL-Proximal, and temperature scaling.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013), and Guo et al., "On
calibration of modern neural networks" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfrank.plans.shipping import runs_on_executors

TEMPERATURES = np.geomspace(0.1, 10, 81)


class Example(NamedTuple):
    """A sparse training example: distinct ``features``, their ``values`` and a class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer with elastic net regularization.

    The per-weight learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    passes: int = 2

    def fit(
        self, examples: Sequence[Example], classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train and return the features with a nonzero weight, and their per-class weights."""
        seen = np.zeros(max(example.features.max() for example in examples) + 1, bool)
        for example in examples:
            seen[example.features] = True
        feature_to_slot = np.cumsum(seen) - 1
        z, grad_sq_sum = np.zeros((2, seen.sum(), classes), np.float32)
        for features, values, label in list(examples) * self.passes:
            slots = feature_to_slot[features]
            old_z = z.take(slots, axis=0)
            old_sq_sum = grad_sq_sum.take(slots, axis=0)
            weights = self._weights(old_z, old_sq_sum)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            grad_sq_sum[slots] = new_sq_sum = old_sq_sum + gradient**2
            sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha
            z[slots] = old_z + gradient - sigma * weights
        weights = self._weights(z, grad_sq_sum)
        is_nonzero = weights.any(axis=1)
        return np.flatnonzero(seen)[is_nonzero], weights[is_nonzero]

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature that minimizes log loss on held-out ``labels``, or 1 if empty."""

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - scaled[range(len(labels)), labels]
        ).mean()

    return float(min(TEMPERATURES, key=log_loss)) if len(labels) else 1.0


@runs_on_executors
def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
