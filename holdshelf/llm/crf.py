"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from holdshelf.llm.arrays import sigmoid

_MAX_STEPS = 100
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-6


def _minimize_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Use L-BFGS to minimize a strictly convex ``objective`` that returns ``(value, gradient)``."""
    value, gradient = objective(params)
    history = deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        s, y = history[-1] if history else (None, None)
        step *= s @ y / (y @ y) if history else 1 / (1 + np.abs(gradient).sum())
        for s, y in history:
            step = step + s * (alphas.pop() - y @ step / (s @ y))

        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        params = params + step
        if value - trial[0] <= _TOLERANCE * max(abs(value), 1):
            break
        history.append((step, trial[1] - gradient))
        value, gradient = trial
    return params


def _forward_messages(
    emissions: np.ndarray, first: np.ndarray, last: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each position's incoming log-odds message, passing from ``first`` to ``last``."""
    messages = np.zeros(len(emissions))
    position = first
    while (is_active := position != last).any():
        position = position[is_active]
        last = last[is_active]
        belief = messages[position] + emissions[position]
        position = position + np.sign(last - position)
        log_scores = np.logaddexp(transitions[0], belief[:, None] + transitions[1])
        messages[position] = log_scores[:, 1] - log_scores[:, 0]
    return messages


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    The emission score for label 1 is ``features @ weights + bias``, and adjacent labels score
    ``transitions[previous, current]``. Sequences are concatenated in one feature matrix and
    delimited by ``offsets``.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def _passes(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        offsets = np.unique(offsets)
        first, last = offsets[:-1], offsets[1:] - 1
        emissions = np.einsum("ij,j->i", features, self.weights) + self.bias
        forward = _forward_messages(emissions, first, last, self.transitions)
        return (
            forward,
            emissions,
            _forward_messages(emissions, last, first, self.transitions.T),
        )

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each position's probability of label 1 with the forward-backward algorithm."""
        return sigmoid(sum(self._passes(features, offsets)))

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient for all parameters."""
        forward, emissions, backward = self._passes(features, offsets)
        is_last = np.isin(np.arange(len(labels)), offsets - 1)
        pair_starts = np.flatnonzero(~is_last)
        belief = forward + emissions

        pair_scores = np.tile(self.transitions, (len(pair_starts), 1, 1))
        pair_scores[:, 1, :] += belief[pair_starts, None]
        log_partition = np.logaddexp(pair_scores[:, 0, 0], pair_scores[:, 1, 0]).sum()
        log_partition += np.logaddexp(0, belief[is_last]).sum()
        pair_scores[:, :, 1] += (emissions + backward)[pair_starts + 1, None]
        pair_scores = np.exp(
            pair_scores - pair_scores.max(axis=(1, 2), keepdims=True)
        ).reshape(-1, 4)
        expected = (pair_scores / pair_scores.sum(axis=1, keepdims=True)).sum(axis=0)
        observed = np.bincount(
            2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
        )

        errors = sigmoid(belief + backward) - labels
        nll = log_partition - emissions @ labels - observed @ self.transitions.ravel()
        return nll, np.concatenate(
            [errors @ features, [errors.sum()], expected - observed]
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Fit by maximum likelihood on standardized features, with L2 regularization."""
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.01
        standardized = (features - mean) / scale

        def unpack(params: np.ndarray) -> Self:
            return cls(params[:-5], params[-5], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            nll, gradient = unpack(params).loss(standardized, offsets, labels)
            return (
                nll + l2_penalty / 2 * params @ params,
                gradient + l2_penalty * params,
            )

        model = unpack(_minimize_lbfgs(objective, np.zeros(features.shape[1] + 5)))
        weights = model.weights / scale
        return cls(weights, model.bias - weights @ mean, model.transitions)
