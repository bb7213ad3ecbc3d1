"""Small-scale logistic regression for calibrating a model's raw signals into probabilities."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 200
TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit logistic regression coefficients by Newton's method. `targets` may be probabilities.

    Each row represents `counts` observations. L2 regularization of strength `l2_penalty` shrinks
    the coefficients toward `prior`, so empty input returns `prior`.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(np.float64)
    for _ in range(MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > TOLERANCE and loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= TOLERANCE:
            break
    return weights
