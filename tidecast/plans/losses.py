"""Losses of a miss ``e = fitted - actual``, and the least-squares systems that minimise them.

A loss is minimised by repeated weighted least squares: a miss counts by the slope of the loss
there, relative to the slope of a square. That holds for any loss that grows with the miss, and
no slower than in proportion to its square near zero.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tidecast.plans.blocks import Step


class Loss(NamedTuple):
    value: Callable[[np.ndarray], np.ndarray]
    trust: Callable[[np.ndarray], np.ndarray]  # slope / miss


def loss_of(value: Callable[[np.ndarray], np.ndarray], step: float = 1e-6) -> Loss:
    """The loss with the given values, its slope measured between two close misses."""
    def trust(miss: np.ndarray) -> np.ndarray:
        safe = np.where(np.abs(miss) < step, np.where(miss < 0, -step, step), miss)
        return np.maximum((value(safe + step / 2) - value(safe - step / 2)) / step / safe, 1e-12)
    return Loss(value, trust)


def huber_value(e: np.ndarray, delta: float = 1.0) -> np.ndarray:
    a = np.abs(e)
    return np.where(a <= delta, 0.5 * e * e, delta * (a - 0.5 * delta))


def huber_trust(e: np.ndarray, delta: float = 1.0) -> np.ndarray:
    return delta / np.maximum(np.abs(e), delta)


HUBER = Loss(huber_value, huber_trust)
SQUARED = Loss(lambda e: e * e, lambda e: np.full(len(e), 2.0))
ABSOLUTE = Loss(np.abs, lambda e: 1.0 / np.maximum(np.abs(e), 1e-9))
#: Forecasts below the actual value cost a quarter more.
UNDER_WEIGHTED = Loss(lambda e: np.where(e < 0, 1.25, 1.0) * huber_value(e), lambda e: np.where(e < 0, 1.25, 1.0) * huber_trust(e))
LOSSES = {"huber": HUBER, "mse": SQUARED, "mae": ABSOLUTE, "under_weighted_huber": UNDER_WEIGHTED}


def triangle(gram: np.ndarray) -> np.ndarray:
    """The upper half of a symmetric matrix, row by row."""
    return gram[np.triu_indices(len(gram))]


def square(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The matrix and the vector from its upper half followed by the vector."""
    size = round((np.sqrt(9 + 8 * len(sums)) - 3) / 2)
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = sums[:-size]
    return gram + np.triu(gram, 1).T, sums[-size:]


def solve_scaled(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Least squares from sums; features that replace each other share their weight, those always 0 get none."""
    size = np.sqrt(np.diag(gram))
    live = size > 0
    size = size[live]
    weights = np.zeros(len(moments))
    if live.any():
        values, vectors = np.linalg.eigh(gram[np.ix_(live, live)] / size / size[:, None])
        keep = values > 1e-14 * values[-1]
        vectors = vectors[:, keep]
        weights[live] = vectors @ ((vectors.T @ (moments[live] / size)) / values[keep]) / size
    return weights


def loss_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None, loss: Loss) -> tuple[np.ndarray, np.ndarray, float]:
    """Matrix and vector of the least-squares system for the change of ``weights``, and the loss they have.

    Solving for the change instead of the weights makes up for rounding in the passes before.
    """
    if weights is None:
        return x.T @ x, x.T @ y, 0.0
    miss = x @ weights - y
    trusted = x * loss.trust(miss)[:, None]
    return trusted.T @ x, -(trusted.T @ miss), float(loss.value(miss).sum())


def next_weights(sums: np.ndarray, weights: np.ndarray | None, memory: np.ndarray, tolerance: float) -> Step:
    """The step after a pass whose sums are a system, the loss and the number of rows."""
    total, count = sums[-2:]
    gram, moments = square(sums[:-2])
    if not count:
        return Step(np.full(len(moments), np.nan), memory, True, math.nan)
    move = solve_scaled(gram, moments)
    if weights is None:
        return Step(move, memory, False, math.nan)
    gain = move @ gram @ move / 2
    return Step(weights + move, memory, gain <= tolerance * total + 1e-12 * count, max(total - gain, 0.0) / count)
