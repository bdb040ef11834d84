"""Logistic regression by Newton steps, for fits of a bounded number of rows and columns."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None,
                 penalty: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Coefficients for the columns of ``x`` and, last, the intercept (not penalised)."""
    z = np.c_[x, np.ones(len(x))]
    weight = np.ones(len(x)) if weight is None else weight
    ridge = np.full(z.shape[1], penalty * weight.sum())
    ridge[-1] = 1e-9
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = predict_logistic(x, w)
        slope = z.T @ (weight * (p - y)) + ridge * w
        curve = (z * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ z + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def predict_logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -35, 35)))
