"""Weak supervision from labeler votes (Dawid and Skene, 1979; Ratner et al., 2016).

Both fitting steps operate on distinct vote patterns and their ``counts``, so their input size is
independent of the corpus size. A vote is 1 (positive), -1 (negative) or 0 (abstain).
"""

import numpy as np

from holdshelf.llm.arrays import sigmoid

# Prior on labeler accuracy, as pseudo-counts: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_MAX_STEPS, _TOLERANCE = 500, 1e-9


def vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    """Return each labeler's vote weight, the log-odds of its reliability."""
    return np.log(reliabilities / (1 - reliabilities))


def posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each vote pattern's positive-class probability, assuming independent errors."""
    return sigmoid(votes @ vote_weights(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy with expectation-maximisation.

    Only agreements and conflicts are informative, so single-vote patterns are excluded. Estimates
    are floored at 0.5 (chance level).
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    n_votes = counts @ np.abs(votes)
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_STEPS):
        p_positive = posteriors(votes, reliabilities)
        n_correct = counts * p_positive @ (votes > 0) + counts * (1 - p_positive) @ (
            votes < 0
        )
        previous = reliabilities
        reliabilities = np.maximum(
            (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES), 0.5
        )
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft ``targets`` using Newton's method.

    L2 regularisation shrinks the weights towards ``prior``.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return cross_entropy + ((weights - prior) ** 2).sum() / 2

    weights = prior
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = counts * (predicted - targets) @ features + weights - prior
        hessian = features.T * counts * predicted * (1 - predicted) @ features
        step = np.linalg.solve(hessian + np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
