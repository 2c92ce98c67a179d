"""Gradient descent on a flat weight array."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(
        self,
        weights: np.ndarray,
        beta1: float = 0.9,
        beta2: float = 0.99,
        epsilon: float = 1e-6,
    ):
        self._weights = weights
        self._momentum = beta1
        self._memory = beta2
        self._epsilon = epsilon
        self._mean = np.zeros_like(weights)
        self._mean_square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        """Apply one bias-corrected update with learning rate ``rate``."""
        self._steps += 1
        self._mean += (1 - self._momentum) * (gradient - self._mean)
        self._mean_square += (1 - self._memory) * (
            gradient * gradient - self._mean_square
        )
        step_size = (
            rate
            * (1 - self._memory**self._steps) ** 0.5
            / (1 - self._momentum**self._steps)
        )
        self._weights -= (
            step_size * self._mean / (np.sqrt(self._mean_square) + self._epsilon)
        )
