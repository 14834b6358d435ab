"""A character-level CNN, implemented in NumPy, that classifies a value using its surrounding context.

Characters are embedded and convolved. The activations are pooled separately over the left context, the value and
the right context, then passed through a hidden layer to produce a logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from auditcast.models.descent import (
    init_adam_state,
    adam_step,
    init_weights,
    stable_sigmoid,
    split_weights,
)

BEFORE_CHARS, VALUE_CHARS, AFTER_CHARS = 24, 48, 8
VALUE_SLICE = slice(BEFORE_CHARS, BEFORE_CHARS + VALUE_CHARS)
POOLING_REGIONS = (
    slice(0, VALUE_SLICE.start),
    VALUE_SLICE,
    slice(VALUE_SLICE.stop, None),
)

N_SYMBOLS = 128
EMBEDDING = 12
KERNEL = 5
N_FILTERS = 32
N_HIDDEN = 24
WEIGHT_SHAPES = [
    (N_SYMBOLS, EMBEDDING),
    (KERNEL * EMBEDDING, N_FILTERS),
    (N_FILTERS,),
    ((len(POOLING_REGIONS) + 1) * N_FILTERS, N_HIDDEN),
    (N_HIDDEN,),
    (N_HIDDEN, 1),
    (1,),
]
N_STEPS, BATCH_SIZE, LEARNING_RATE = 700, 48, 0.01
WINDOWS_PER_BATCH = 256


class Snippet(NamedTuple):
    """A value with its left and right context."""

    before: str
    value: str
    after: str


def train(snippets: Sequence[Snippet], labels: np.ndarray, seed: int) -> np.ndarray:
    """Train the network with Adam on cross-entropy loss and return the flattened weights."""
    rng = np.random.default_rng(seed)
    windows, offsets = encode_windows(snippets)
    state = init_adam_state(init_weights(WEIGHT_SHAPES, rng))
    for step in range(1, N_STEPS + 1):
        batch = rng.integers(len(snippets), size=BATCH_SIZE)
        grad = gradient(
            state[0],
            windows[rng.integers(offsets[batch], offsets[batch + 1])],
            labels[batch],
        )
        adam_step(state, grad, step, LEARNING_RATE * (1 - step / (N_STEPS + 1)))
    return state[0].copy()


def margins(weights: np.ndarray, snippets: Sequence[Snippet]) -> np.ndarray:
    """Return the logit for each snippet. Long values take the maximum over windows that cover the entire value."""
    if not snippets:
        return np.zeros(0)
    windows, offsets = encode_windows(snippets)
    starts = range(0, len(windows), WINDOWS_PER_BATCH)
    batch_logits = [
        _forward(weights, windows[start : start + WINDOWS_PER_BATCH])[-1]
        for start in starts
    ]
    return np.maximum.reduceat(np.concatenate(batch_logits), offsets[:-1]).astype(float)


def encode_windows(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of ASCII codes with one row per window, and the row offsets of each snippet."""
    rows, offsets = [], [0]
    for before, value, after in snippets:
        left = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        right = after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
        last_start = max(len(value) - VALUE_CHARS, 0)
        for start in (*range(0, last_start, VALUE_CHARS), last_start):
            rows.append(
                left
                + value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0")
                + right
            )
        offsets.append(len(rows))
    codes = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8)
    return codes.reshape(len(rows), -1), np.array(offsets)


def gradient(
    weights: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean cross-entropy loss over ``windows`` by backpropagation."""
    _, filters, _, hidden_weights, _, output_weights, _ = split_weights(
        weights, WEIGHT_SHAPES
    )
    patches, activations, pooled, hidden, logits = _forward(weights, windows)
    grad_logits = ((stable_sigmoid(logits) - labels) / len(labels)).astype(
        weights.dtype
    )[:, None]
    grad_hidden = grad_logits @ output_weights.T * (hidden > 0)
    *grad_max_pools, grad_mean_pool = np.split(
        grad_hidden @ hidden_weights.T, len(POOLING_REGIONS) + 1, axis=1
    )

    grad_conv = np.zeros_like(activations)
    for region, grad_max_pool in zip(POOLING_REGIONS, grad_max_pools):
        max_indices = activations[:, region].argmax(axis=1, keepdims=True)
        np.put_along_axis(
            grad_conv[:, region], max_indices, grad_max_pool[:, None], axis=1
        )
    grad_conv[:, VALUE_SLICE] += (
        _value_pooling_weights(windows, weights.dtype)[:, :, None]
        * grad_mean_pool[:, None]
    )
    grad_conv = (grad_conv * (activations > 0)).reshape(-1, N_FILTERS)

    grad_patches = (grad_conv @ filters.T).reshape(-1, EMBEDDING)
    symbols = _extract_patches(windows).ravel()
    grad_embeddings = np.column_stack(
        [np.bincount(symbols, column, N_SYMBOLS) for column in grad_patches.T]
    )
    grads = [grad_embeddings]
    for inputs, grad_preactivation in (
        (patches, grad_conv),
        (pooled, grad_hidden),
        (hidden, grad_logits),
    ):
        grads += [inputs.T @ grad_preactivation, grad_preactivation.sum(axis=0)]
    return np.concatenate([grad.ravel() for grad in grads], dtype=weights.dtype)


def _forward(weights: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    (
        embeddings,
        filters,
        filter_bias,
        hidden_weights,
        hidden_bias,
        output_weights,
        output_bias,
    ) = split_weights(weights, WEIGHT_SHAPES)
    patches = embeddings.take(_extract_patches(windows), axis=0).reshape(
        -1, KERNEL * EMBEDDING
    )
    activations = np.maximum(patches @ filters + filter_bias, 0).reshape(
        *windows.shape, N_FILTERS
    )
    mean = (
        _value_pooling_weights(windows, weights.dtype)[:, None]
        @ activations[:, VALUE_SLICE]
    )[:, 0]
    pooled = np.hstack(
        [*(activations[:, region].max(axis=1) for region in POOLING_REGIONS), mean]
    )
    hidden = np.maximum(pooled @ hidden_weights + hidden_bias, 0)
    return (
        patches,
        activations,
        pooled,
        hidden,
        (hidden @ output_weights + output_bias)[:, 0],
    )


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    return sliding_window_view(
        np.pad(windows, ((0, 0), (KERNEL // 2, KERNEL // 2))), KERNEL, axis=1
    )


def _value_pooling_weights(windows: np.ndarray, dtype: np.dtype) -> np.ndarray:
    mask = (windows[:, VALUE_SLICE] > 0).astype(dtype)
    return mask / np.maximum(mask.sum(axis=1, keepdims=True), 1)
