"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Sequences are concatenated, delimited by ``offsets`` and processed together, one position at a time.
With binary labels, each message is a scalar: the log odds of label 1.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted linear-chain CRF.

    ``weights`` apply to a bias term and the standardised features of a position and its neighbours.
    ``transitions[a, b]`` is the score of label ``b`` following label ``a``.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, given its entire sequence."""
        inputs = _with_neighbours((features - self.centre) / self.spread, offsets)
        return ForwardBackward(
            inputs @ self.weights, self.transitions, offsets
        ).marginals()


class ForwardBackward:
    """Forward-backward inference, where ``unary`` holds each position's score for label 1."""

    def __init__(self, unary: np.ndarray, transitions: np.ndarray, offsets: np.ndarray):
        offsets = np.unique(offsets)
        lengths = np.diff(offsets)
        self.unary = unary
        self.transitions = transitions
        self.lasts = offsets[1:] - 1
        self.followed = np.delete(np.arange(len(unary)), self.lasts)
        self.forward = _propagate_messages(unary, transitions, offsets[:-1], lengths, 1)
        self.backward = _propagate_messages(
            unary, transitions.T, self.lasts, lengths, -1
        )

    def marginals(self) -> np.ndarray:
        return np.exp(-np.logaddexp(0, self.unary - self.forward - self.backward))

    def log_partition(self) -> float:
        score_00, score_10 = self.transitions[:, 0]
        log_scales = np.logaddexp(score_00, self.forward[self.followed] + score_10)
        return log_scales.sum() + np.logaddexp(0, self.forward[self.lasts]).sum()

    def expected_transitions(self) -> np.ndarray:
        scores = np.tile(self.transitions[:, :, None], len(self.followed))
        scores[1, :] += self.forward[self.followed]
        scores[:, 1] += self.backward[self.followed + 1]
        potentials = np.exp(scores - scores.max(axis=(0, 1)))
        return (potentials / potentials.sum(axis=(0, 1))).sum(axis=2)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularised maximum likelihood. With no training data it predicts 0.5."""
    n_samples = max(len(features), 1)
    mean = features.sum(axis=0) / n_samples
    std = np.sqrt(np.square(features - mean).sum(axis=0) / n_samples).clip(
        _MIN_FEATURE_SCALE
    )
    inputs = _with_neighbours((features - mean) / std, offsets)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        messages = ForwardBackward(
            inputs @ params[4:], params[:4].reshape(2, 2), offsets
        )
        transition_ids = 2 * labels[messages.followed] + labels[messages.followed + 1]
        observed = np.append(np.bincount(transition_ids, minlength=4), labels @ inputs)
        expected = np.append(
            messages.expected_transitions(), messages.marginals() @ inputs
        )
        loss = messages.log_partition() + (l2_penalty / 2 * params - observed) @ params
        return loss / n_samples, (expected - observed + l2_penalty * params) / n_samples

    best_params = _minimise(loss_and_gradient, np.zeros(4 + inputs.shape[1]))
    return LinearChainCRF(mean, std, best_params[4:], best_params[:4].reshape(2, 2))


def _with_neighbours(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add a bias term and neighbouring positions' features, edge-padding each sequence."""
    idx = np.arange(len(features))
    lengths = np.diff(offsets)
    prev_idx = np.maximum(idx - 1, np.repeat(offsets[:-1], lengths))
    next_idx = np.minimum(idx + 1, np.repeat(offsets[1:] - 1, lengths))
    return np.column_stack(
        [np.ones(len(features)), features, features[prev_idx], features[next_idx]]
    )


def _propagate_messages(
    unary: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return each position's log odds, accumulated from its sequence's start through itself."""
    (score_00, score_01), (score_10, score_11) = transitions
    logits, order = unary.copy(), np.argsort(lengths)
    starts = starts[order]
    distances = np.arange(1, lengths.max(initial=0))
    for distance, n_finished in zip(
        distances, lengths[order].searchsorted(distances, "right")
    ):
        idx = starts[n_finished:] + step * distance
        prev = logits[idx - step]
        logits[idx] += np.logaddexp(score_01, prev + score_11) - np.logaddexp(
            score_00, prev + score_10
        )
    return logits


def _minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tolerance=1e-8,
) -> np.ndarray:
    """Run L-BFGS on a strictly convex ``loss_fn`` that returns its value and gradient."""
    loss, gradient = loss_fn(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    while True:
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        while -gradient @ step > tolerance:
            new_loss, new_gradient = loss_fn(x + step)
            if new_loss <= loss + 1e-4 * gradient @ step:
                break
            step = step / 2
        else:
            return x
        history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
