"""Logistic regression for small in-memory datasets."""

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-8


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit coefficients that minimise weighted log loss plus an L2 penalty centred on `prior`.

    Uses Newton's method with step halving, so it also converges on linearly separable data.
    """

    def compute_loss(candidate_coefs: np.ndarray) -> float:
        log_odds = features @ candidate_coefs
        log_loss = sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + l2_penalty * np.sum((candidate_coefs - prior) ** 2) / 2

    coefs = prior.astype(float)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (sample_weights * (probs - labels)) + l2_penalty * (
            coefs - prior
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(coefs)), gradient)
        while np.abs(step).max() >= _TOLERANCE and compute_loss(
            coefs - step
        ) > compute_loss(coefs):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            break
        coefs = coefs - step
    return coefs
