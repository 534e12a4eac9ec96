"""Flat weight vectors for small neural networks, and the Adam optimizer (Kingma and Ba, 2015)."""

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def init_weights(shapes: Shapes, seed: int) -> np.ndarray:
    """Initialize a flat weight vector: Gaussian matrices with std 1/sqrt(width), zero vectors."""
    rng = np.random.default_rng(seed)
    params = [
        rng.normal(0, shape[-1] ** -0.5, shape) if len(shape) > 1 else np.zeros(shape)
        for shape in shapes.values()
    ]
    return np.concatenate([param.ravel() for param in params]).astype(np.float32)


def get_parameter_views(vector: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Split a flat weight or gradient vector into named views that share its memory."""
    views = np.split(vector, np.cumsum([math.prod(shape) for shape in shapes.values()]))
    return SimpleNamespace(**dict(zip(shapes, map(np.reshape, views, shapes.values()))))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


class Adam:
    """Adam optimizer that updates a flat weight vector in place."""

    def __init__(self, weights: np.ndarray):
        self._weights, self._steps = weights, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        # The epsilon keeps the moments of unused weights from decaying into slow subnormal floats.
        self._mean += 0.1 * (gradient - self._mean) + 1e-20
        self._square += 0.01 * (gradient * gradient - self._square) + 1e-20
        bias_correction = math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._weights -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-6)
        )
