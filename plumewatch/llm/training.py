"""Shared training utilities for small NumPy models: deterministic sampling and an optimizer."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

Weights = Mapping[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` narrow rows, regardless of partitioning."""
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(max_rows)


class Adam:
    """In-place Adam optimizer whose learning rate decays linearly to 0 over ``steps``."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step, matching gradients to weights by name."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - _SQUARE_DECAY**self._taken)) + _EPSILON
            self._weights[name][...] -= (
                learning_rate * first_moment / (1 - _MEAN_DECAY**self._taken) / denom
            )
