"""Small helpers for models that are trained in numpy on bounded samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam updates of named arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {name: np.zeros_like(w) for name, w in weights.items()}
        self.square = {name: np.zeros_like(w) for name, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.001 * (gradient**2 - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.steps)
            square = self.square[name] / (1 - 0.999**self.steps)
            self.weights[name] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def bounded_sample(rows: DataFrame, column: str, size: int) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of a column, so that every run takes the same."""
    n = rows.count()
    place = F.pmod(F.xxhash64(column, F.lit(n)), F.lit(1 << 40)) / (1 << 40)
    return rows.where(place < size / max(n, 1)).limit(2 * size)
