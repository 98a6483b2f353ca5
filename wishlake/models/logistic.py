"""Logistic regression on counts pre-aggregated in Spark."""

from __future__ import annotations

import numpy as np


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    penalty: float = 0.1,
) -> np.ndarray:
    """Return the fitted intercept and coefficients. Row ``i`` of ``features`` represents ``totals[i]`` examples.

    The L2 ``penalty`` also applies to the intercept, which guarantees a unique finite solution even with few examples,
    separable classes or a single class. Empty input returns zeros.
    """
    design_matrix = np.column_stack([np.ones(len(features)), features])

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (totals * probs - positives) + penalty * weights
        hessian = design_matrix.T * (
            totals * probs * (1 - probs)
        ) @ design_matrix + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-10:
            break
    return weights
