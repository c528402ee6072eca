"""A small logistic regression for calibrating scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    """P(label = 1) from a few standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        z = (np.asarray(features, dtype=float) - self.centre) / self.scale @ self.weights + self.bias
        return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1e-2, steps: int = 50
) -> Logistic:
    """Newton's method with a ridge penalty; targets may be probabilities.

    ``weights`` counts each row, so grouped data fits as its expansion would.
    With no rows, every score is 0.5; with one class only, close to that class.
    """
    x = np.asarray(features, dtype=float)
    y = np.asarray(targets, dtype=float)
    n = np.ones(len(y)) if weights is None else np.asarray(weights, dtype=float)
    if not len(y):
        return Logistic(np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1]), 0.0)
    centre = np.average(x, axis=0, weights=n)
    scale = np.sqrt(np.average((x - centre) ** 2, axis=0, weights=n))
    scale[scale < 1e-9] = 1.0
    z = np.column_stack([(x - centre) / scale, np.ones(len(y))])
    beta = np.zeros(z.shape[1])
    penalty = ridge * n.sum() * np.eye(len(beta)) / 10
    penalty[-1, -1] = 1e-3
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(z @ beta, -30, 30)))
        gradient = z.T @ (n * (p - y)) + penalty @ beta
        hessian = (z * (n * p * (1 - p))[:, None]).T @ z + penalty
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return Logistic(centre, scale, beta[:-1], float(beta[-1]))
