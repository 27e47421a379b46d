"""Turning raw scores into probabilities, and probabilities into decisions."""

from __future__ import annotations

import numpy as np


def logistic_curve(x: np.ndarray, y: np.ndarray, times: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and offset of a logistic fit of ``y`` (0 or 1) on ``x``, by Newton steps with a weak pull to 0.

    ``times`` tells how often each pair occurs.
    """
    if times is None:
        times, scale = np.ones(len(x)), x.std() or 1.0
    else:
        scale = np.sqrt(np.average((x - np.average(x, weights=times)) ** 2, weights=times)) or 1.0
    features = np.column_stack((x / scale, np.ones(len(x))))
    at, pull = np.zeros(2), np.diag([0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ at, -30, 30)))
        bend = features.T @ (features * (times * p * (1 - p))[:, None]) + pull
        at = at + np.linalg.solve(bend, features.T @ (times * (y - p)) - pull @ at)
    return float(at[0] / scale), float(at[1])


def recall_threshold(chance: np.ndarray, y: np.ndarray, recall: float, times: np.ndarray | None = None) -> float:
    """The highest threshold that still finds the share ``recall`` of the positives; ``times`` as in ``logistic_curve``."""
    times = np.ones(len(y), dtype=np.int64) if times is None else times
    order = np.argsort(chance[y == 1])
    positive, reached = chance[y == 1][order], np.cumsum(times[y == 1][order])
    if not len(positive):
        return 1.0
    return float(positive[np.searchsorted(reached, int((1 - recall) * reached[-1]), side="right")])
