"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

Sequences are concatenated and delimited by ``offsets``. ``emissions`` holds scores with one row per element and
one column per label, and ``transitions[a, b]`` is the score of label b following label a.
"""

from __future__ import annotations

import numpy as np


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each element's marginal label probabilities given its sequence. Overwrites ``emissions`` in place."""
    potentials, forward, backward = _forward_backward(
        emissions, np.exp(transitions), offsets
    )
    potentials *= forward
    potentials *= backward
    return _normalise(potentials)


def compute_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to ``emissions`` and ``transitions``."""
    exp_transitions = np.exp(transitions)
    potentials, forward, backward = _forward_backward(
        emissions.copy(), exp_transitions, offsets
    )
    grad_emissions = _normalise(potentials * forward * backward)
    grad_emissions[np.arange(len(labels)), labels] -= 1

    next_indices = np.setdiff1d(np.arange(len(labels)), offsets)
    alpha = (potentials * forward)[next_indices - 1]
    beta = (potentials * backward)[next_indices]
    grad_transitions = exp_transitions * (
        (alpha / (alpha @ exp_transitions * beta).sum(axis=1, keepdims=True)).T @ beta
    )
    np.subtract.at(
        grad_transitions, (labels[next_indices - 1], labels[next_indices]), 1
    )
    return grad_emissions, grad_transitions


def _forward_backward(
    emissions: np.ndarray, exp_transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each element's emission potentials and forward and backward messages, all up to a scale factor."""
    emissions -= np.maximum.reduce(list(emissions.T))[:, None]
    potentials = np.exp(emissions, out=emissions)
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    ).tolist()
    forward = _sweep(
        potentials, exp_transitions, offsets[longest_first], 1, batch_sizes
    )
    backward = _sweep(
        potentials,
        exp_transitions.T.copy(),
        offsets[longest_first + 1] - 1,
        -1,
        batch_sizes,
    )
    return potentials, forward, backward


def _sweep(
    potentials: np.ndarray,
    exp_transitions: np.ndarray,
    positions: np.ndarray,
    direction: int,
    batch_sizes: list[int],
) -> np.ndarray:
    """Propagate messages from ``positions`` along all sequences in lockstep. Sequences must be sorted longest first."""
    messages = np.empty_like(potentials)
    state = np.ones((len(positions), len(exp_transitions)), potentials.dtype)
    ones = np.ones_like(exp_transitions)
    for batch_size in batch_sizes:
        positions = positions[:batch_size]
        state = state[:batch_size]
        messages[positions] = state
        state = (state * potentials.take(positions, axis=0)).dot(exp_transitions)
        state /= state.dot(ones)
        positions += direction
    return messages


def _normalise(rows: np.ndarray) -> np.ndarray:
    rows /= rows @ np.ones((rows.shape[1], 1), rows.dtype)
    return rows
