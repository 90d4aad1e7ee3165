"""Logistic regression on a few dense features, used to calibrate raw scores into probabilities."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 100
_STEP_SIZES = 0.5 ** np.arange(20)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights that minimise log loss with an L2 penalty centred on ``prior``; empty input returns ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.sum(np.logaddexp(0.0, log_odds) - targets * log_odds)
            + ridge * np.sum((weights - prior) ** 2) / 2
        )

    weights = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - targets) + ridge * (weights - prior)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge * np.eye(len(weights))
        step, current_loss = np.linalg.solve(hessian, gradient), loss(weights)
        step_size = next(
            (
                size
                for size in _STEP_SIZES
                if loss(weights - size * step) < current_loss - 1e-9
            ),
            None,
        )
        if step_size is None:
            break
        weights = weights - step_size * step
    return weights
