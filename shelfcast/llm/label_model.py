"""Weak-supervision label model fitted to votes without ground truth (Dawid and Skene, 1979).

Operates on the small set of distinct vote patterns and their counts.
"""

import numpy as np

from shelfcast.llm.logistic import fit_logistic, sigmoid

# Prior pseudo-counts: each labeler starts with 8 correct votes out of 10.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8

# Assume that labelers are better than chance but never perfect.
_ACCURACY_RANGE = 0.55, 0.99

_MAX_STEPS = 500
_TOLERANCE = 1e-9
_RIDGE = 1.0


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, is_known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's probability of being positive.

    Uses expectation-maximisation. `votes` has one row per pattern and one column per labeler, with
    values 1 (positive), -1 (negative) or 0 (abstain).
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    vote_counts = counts @ np.abs(votes)
    for _ in range(_MAX_STEPS):
        posteriors = np.where(
            is_known_positive, 1, sigmoid(votes @ _log_odds(accuracies))
        )
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        prev_accuracies = accuracies
        accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            vote_counts + _PRIOR_VOTES
        )
        accuracies = accuracies.clip(*_ACCURACY_RANGE)
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies, posteriors


def train_classifier(
    features: np.ndarray,
    counts: np.ndarray,
    posteriors: np.ndarray,
    accuracies: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression coefficients for `features`: votes first, then any extra features.

    Each pattern is assigned its most likely label, weighted by confidence. The extra features are
    therefore learned where labelers agree, and determine the prediction where they abstain or tie.
    """
    prior = np.pad(_log_odds(accuracies), (0, features.shape[1] - len(accuracies)))
    return fit_logistic(
        features, posteriors > 0.5, counts * np.abs(2 * posteriors - 1), prior, _RIDGE
    )


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
