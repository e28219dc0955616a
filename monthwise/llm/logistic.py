"""Low-dimensional logistic regression for calibrating raw model scores into probabilities."""

import numpy as np

NEWTON_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, strength: float
) -> np.ndarray:
    """Return the MAP weights under a Gaussian prior, or ``prior`` if there are no examples."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return log_loss + strength / 2 * np.sum((weights - prior) ** 2)

    weights = np.array(prior, float)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + strength * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + strength * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
