"""Probability calibration for classifier outputs."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which approach 0 and 1 as the number of examples per class grows."""
    positives = labels.sum()
    return np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    base: np.ndarray,
    ridge: float,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit ``sigmoid(base + features @ weights)`` to the targets with L2 regularization and return the weights.

    ``counts`` holds the sample weights: the number of examples each row represents.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        predicted = sigmoid(base + features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * weights
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        # Damp large steps, because Newton's method overshoots where the sigmoid saturates.
        weights -= step / (1 + np.abs(step).max())
    return weights
