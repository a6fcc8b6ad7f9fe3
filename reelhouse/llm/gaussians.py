"""Gaussian estimates from grouped moments: means, covariances, Cholesky factors and distances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def moments(features: list[str]) -> list[Column]:
    """Aggregates for a mean and covariance: count, sums, and sums of products (lower triangle by rows).

    They combine within each task, so a group of any size sends one row per task.
    """
    sums = F.array(*[F.sum(f) for f in features])
    products = F.array(*[F.sum(F.col(a) * F.col(b)) for i, a in enumerate(features) for b in features[:i + 1]])
    return [F.count(F.lit(1)).alias("_n"), sums.alias("_s"), products.alias("_p")]


def estimate(n: int, sums: list[float], products: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance from ``moments``."""
    d = len(sums)
    mean = np.array(sums, float) / n
    second = np.zeros((d, d))
    second[np.tril_indices(d)] = products
    second = second + np.tril(second, -1).T
    return mean, second / n - np.outer(mean, mean)


def whitener(cov: np.ndarray) -> np.ndarray:
    """Inverse of the Cholesky factor; a whitened vector's squared length is its Mahalanobis distance."""
    return np.linalg.inv(np.linalg.cholesky(cov))


def squared_distance(features: list[str], center: Column, whiten: Column) -> Column:
    """Mahalanobis distance, squared; ``whiten`` holds the whitener by rows."""
    d = len(features)
    shifted = [F.col(f) - center[i] for i, f in enumerate(features)]
    total = F.lit(0.0)
    for i in range(d):
        row = F.lit(0.0)
        for j in range(i + 1):
            row = row + whiten[i * d + j] * shifted[j]
        total = total + row * row
    return total
