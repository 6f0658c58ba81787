"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

A label sequence scores the sum of `emissions` at positions labelled 1, plus `coupling` for each
adjacent pair with equal labels. Messages are log odds, for numerical stability on long sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from flowsift.llm.words import lengths_to_offsets

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _forward(emissions: np.ndarray, lengths: np.ndarray, coupling: float) -> np.ndarray:
    """Compute each position's forward message: log odds from earlier positions in its sequence."""
    order = np.argsort(-lengths, kind="stable")
    positions = lengths_to_offsets(lengths)[order]
    messages = np.zeros(len(emissions))
    for n_active in np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=0))
    ):
        positions = positions[:n_active]
        belief = emissions[positions] + messages[positions]
        positions = positions + 1
        messages[positions] = np.logaddexp(belief + coupling, 0) - np.logaddexp(
            belief, coupling
        )
    return messages


def _backward(
    emissions: np.ndarray, lengths: np.ndarray, coupling: float
) -> np.ndarray:
    return _forward(emissions[::-1], lengths[::-1], coupling)[::-1]


def marginals(
    emissions: np.ndarray, lengths: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute the probability of label 1 at each position using the forward-backward algorithm."""
    chain_args = (emissions, lengths, coupling)
    return sigmoid(_forward(*chain_args) + emissions + _backward(*chain_args))


def negative_log_likelihood(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient. `params` holds the feature weights, then the coupling."""
    emissions = features @ params[:-1]
    coupling = params[-1]
    forward_belief = emissions + _forward(emissions, lengths, coupling)
    backward_belief = emissions + _backward(emissions, lengths, coupling)
    last_idx = lengths_to_offsets(lengths)[1:] - 1
    edge_idx = np.delete(np.arange(len(labels)), last_idx)
    left = forward_belief[edge_idx]
    right = backward_belief[edge_idx + 1]

    agreements = np.sum(labels[edge_idx] == labels[edge_idx + 1])
    expected_agreements = sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    ).sum()
    log_partition = (
        np.logaddexp(left, coupling).sum()
        + np.logaddexp(forward_belief[last_idx], 0).sum()
    )
    residuals = sigmoid(forward_belief + backward_belief - emissions) - labels
    loss = log_partition - emissions @ labels - coupling * agreements
    return loss, np.append(residuals @ features, expected_agreements - agreements)


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and coupling by maximum likelihood with an L2 `penalty`."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(params, features, labels, lengths)
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    fitted_params = _minimize(objective, np.zeros(features.shape[1] + 1))
    return fitted_params[:-1], float(fitted_params[-1])


def _minimize(
    objective: Objective, params: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    loss, gradient = objective(params)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(1.0, np.linalg.norm(gradient))
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if loss - trial[0] <= tolerance * max(loss, 1.0):
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
