"""Logistic loss by Newton's method, for models of a few dozen features."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights that minimise the logistic loss plus ``ridge / 2`` times their squared length."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = sigmoid(features @ weights)
        slope = features.T @ (chance - target) + ridge * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max(initial=0.0) < 1e-8:
            break
    return weights


def standardiser(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and spread of each column; a constant column gets spread 1."""
    spread = features.std(axis=0)
    return features.mean(axis=0), np.where(spread > 1e-12, spread, 1.0)
