"""Gradient descent utilities shared by several models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

Shape = tuple[int, ...]

# An Adam step makes a dozen passes over its arrays. Chunks of about this length stay in the CPU cache.
WEIGHTS_PER_CHUNK = 1 << 15
CACHE_LINE_BYTES = 64

_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.999, 1e-7
_ADAM_CONSTANTS = (_DECAY, _SQUARE_DECAY, 1 - _SQUARE_DECAY, _EPSILON)


def aligned_zeros(shape: Shape, dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that SIMD instructions don't cross cache lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def split_weights(
    flat_weights: np.ndarray, shapes: Sequence[Shape]
) -> list[np.ndarray]:
    """Split a flat vector into views with the given shapes."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(flat_weights, end_offsets[:-1]), shapes)
    ]


def init_weights(shapes: Sequence[Shape], rng: np.random.Generator) -> np.ndarray:
    """Return a flat vector of Glorot-uniform weight matrices and zero biases."""
    parts = [
        (
            rng.uniform(-1, 1, math.prod(shape)) * math.sqrt(6 / sum(shape))
            if len(shape) > 1
            else np.zeros(shape)
        )
        for shape in shapes
    ]
    return np.concatenate(parts).astype(np.float32)


def downcast_if_safe(values: np.ndarray) -> np.ndarray:
    """Cast to float32, which is twice as fast, unless the squared values might overflow."""
    return values.astype(np.float32) if np.abs(values).max(initial=0) < 1e12 else values


def stable_sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def scatter(shares: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
    """Scatter-add each row's ``shares`` into a dense matrix at that row's ``columns``."""
    dense = np.zeros((len(shares), width), shares.dtype)
    np.add.at(dense, (np.arange(len(shares))[:, None], columns), shares)
    return dense


def init_adam_state(weights: np.ndarray) -> np.ndarray:
    """Return the initial Adam state as three rows: the weights and zeroed first and second moment estimates."""
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])


def adam_step(
    state: np.ndarray, gradient: np.ndarray, step_no: int, learning_rate: float
) -> None:
    """Apply Adam step ``step_no`` (1-based) in place. ``gradient`` is overwritten as scratch space."""
    for chunk in _split_into_chunks([*state, gradient]):
        _adam_update_chunk(chunk, _ADAM_CONSTANTS, _step_size(step_no, learning_rate))


class Adam:
    """A stateful version of :func:`adam_step` that updates a copy of ``weights`` using preallocated buffers."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        buffers = [aligned_zeros(weights.shape, weights.dtype) for _ in range(4)]
        self.weights = buffers[0]
        self.gradient = buffers[-1]
        self.weights[:] = weights
        self.rate, self.n_steps = learning_rate, 0
        self._runs = _split_into_chunks(buffers)
        self._constants = [
            np.array(constant, weights.dtype) for constant in _ADAM_CONSTANTS
        ]

    def step(self) -> None:
        """Update ``weights`` from the ``gradient`` buffer, which is overwritten as scratch space."""
        self.n_steps += 1
        step_size = np.array(_step_size(self.n_steps, self.rate), self.weights.dtype)
        for chunk in self._runs:
            _adam_update_chunk(chunk, self._constants, step_size)


def _split_into_chunks(vectors: Sequence[np.ndarray]) -> list[list[np.ndarray]]:
    """Split equal-length ``vectors`` into chunks that preserve their cache-line alignment."""
    length = len(vectors[0])
    n_chunks = max(round(length / WEIGHTS_PER_CHUNK), 1)
    starts = [
        length * i // n_chunks // CACHE_LINE_BYTES * CACHE_LINE_BYTES
        for i in range(n_chunks)
    ]
    return [
        [vector[start:end] for vector in vectors]
        for start, end in pairwise([*starts, length])
    ]


def _step_size(step_no: int, learning_rate: float) -> float:
    return learning_rate * math.sqrt(1 - _SQUARE_DECAY**step_no) / (1 - _DECAY**step_no)


def _adam_update_chunk(
    chunk: Sequence[np.ndarray], constants: Sequence, step_size: float | np.ndarray
) -> None:
    weights, first_moment, second_moment, gradient = chunk
    beta1, beta2, one_minus_beta2, epsilon = constants
    first_moment -= gradient
    first_moment *= beta1
    first_moment += gradient
    gradient *= gradient
    gradient *= one_minus_beta2
    second_moment *= beta2
    second_moment += gradient
    np.sqrt(second_moment, out=gradient)
    gradient += epsilon
    np.divide(first_moment, gradient, out=gradient)
    gradient *= step_size
    weights -= gradient


class EarlyStopping:
    """Signals that training should stop once a metric hasn't decreased for ``patience`` consecutive epochs."""

    def __init__(self, patience: int):
        self.patience = patience
        self.best = math.inf
        self.waited = 0

    def observe(self, metric: float) -> bool:
        """Record an epoch's metric and return whether it is the best so far."""
        improved = metric < self.best
        self.best, self.waited = (
            (metric, 0) if improved else (self.best, self.waited + 1)
        )
        return improved

    @property
    def is_due(self) -> bool:
        """Whether training should stop."""
        return self.waited >= self.patience
