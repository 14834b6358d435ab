"""Feed-forward networks, trained across partitions by local Adam with periodic averaging (Stich, 2019).

Each epoch is one Spark job: every shard resumes mini-batch Adam from the same state, then the weights and moment
estimates are averaged, weighted by row count. With one shard this is plain sequential Adam. A shard holds and returns
indicator weights only for the indicators it contains. MLlib's perceptron isn't used as it lacks ReLU, dropout and Adam.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from auditcast.models.blocks import Blocks, Examples, SparseRows
from auditcast.models.descent import (
    Shape,
    init_adam_state,
    adam_step,
    init_weights,
    scatter,
    split_weights,
)

INFERENCE_ROWS = 2048

# Maps a batch and the network outputs to the loss gradient and a per-row metric for the training history.
Loss = Callable[[Examples, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Layer(NamedTuple):
    """A dense layer with ``relu``, ``tanh`` or no activation, followed by dropout during training."""

    units: int
    activation: str | None
    dropout: float = 0.0


@dataclass(frozen=True)
class Network:
    """A stack of layers over ``n_numbers`` numeric inputs and ``n_indicators`` sparse indicator inputs."""

    layers: tuple[Layer, ...]
    n_numbers: int
    n_indicators: int

    @property
    def shapes(self) -> list[Shape]:
        """The shapes of each layer's weight matrix and bias."""
        widths = [
            self.n_numbers + self.n_indicators,
            *(layer.units for layer in self.layers),
        ]
        return [
            shape
            for n_in, n_out in pairwise(widths)
            for shape in ((n_in, n_out), (n_out,))
        ]

    @property
    def state_bytes(self) -> int:
        """The size in bytes of the weights and Adam's two moment estimates."""
        return 12 * sum(map(math.prod, self.shapes))

    def starting_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Initialize a flat weight vector that preserves activation scale through any number of ReLU layers.

        Square ReLU layers after the first layer start as the identity (Le et al., 2015), so that even tiny updates
        accumulate across layers. Other ReLU layers are scaled by their effective fan-in (He et al., 2015); the few
        active indicators are assumed to contribute as much as the numeric inputs.
        """
        flat_weights = init_weights(self.shapes, rng)
        for layer_no, (layer, matrix) in enumerate(
            zip(self.layers, split_weights(flat_weights, self.shapes)[::2])
        ):
            fan_in = len(matrix) if layer_no else min(len(matrix), 2 * self.n_numbers)
            if layer.activation == "relu" and layer_no and fan_in == layer.units:
                matrix[:] = np.eye(layer.units)
            elif layer.activation == "relu":
                matrix *= math.sqrt(sum(matrix.shape) / fan_in)
        return flat_weights

    def input_positions(self, batch: Examples) -> np.ndarray:
        """Return the input indices of the batch's active indicators."""
        return self.n_numbers + batch.slots

    def own_inputs(self, shard: Examples) -> tuple[np.ndarray, Examples]:
        """Return the input indices used by a shard, and its examples with slots remapped to shard-local indices."""
        slots, local_slots = np.unique(shard.slots, return_inverse=True)
        input_indices = np.append(range(self.n_numbers), self.n_numbers + slots)
        return input_indices, replace(
            shard, slots=local_slots.reshape(shard.slots.shape)
        )

    def predict(self, flat_weights: np.ndarray, examples: Examples) -> np.ndarray:
        """Compute the network outputs with dropout disabled."""
        weights = split_weights(flat_weights, self.shapes)
        return np.vstack(
            [self.run(weights, chunk)[0] for chunk in examples.chunks(INFERENCE_ROWS)]
        )

    def run(
        self,
        weights: list[np.ndarray],
        batch: Examples,
        rng: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, Callable]:
        """Run the forward pass and return the outputs and a backpropagation function.

        That function takes the output gradient and writes the weight gradients in place.
        """
        positions = self.input_positions(batch)
        activations = [batch.numbers]
        derivatives = []
        for layer, matrix, bias in zip(self.layers, weights[::2], weights[1::2]):
            pre_activation = activations[-1] @ matrix[: activations[-1].shape[1]]
            pre_activation += bias
            if len(activations) == 1 and positions.size:
                pre_activation += np.einsum(
                    "rs,rsu->ru", batch.shares, matrix[positions]
                )
            output, derivative = _activate(pre_activation, layer.activation)
            if rng is not None and layer.dropout:
                dropout_mask = (
                    rng.random(output.shape, np.float32) >= layer.dropout
                ) / np.float32(1 - layer.dropout)
                output = output * dropout_mask
                derivative = derivative * dropout_mask
            activations.append(output)
            derivatives.append(derivative)

        def backward(delta: np.ndarray, gradients: list[np.ndarray]) -> None:
            for layer_no in reversed(range(len(self.layers))):
                delta = delta * derivatives[layer_no]
                np.matmul(
                    activations[layer_no].T,
                    delta,
                    out=gradients[2 * layer_no][: activations[layer_no].shape[1]],
                )
                delta.sum(axis=0, out=gradients[2 * layer_no + 1])
                if layer_no:
                    delta = delta @ weights[2 * layer_no].T
            gradients[0][self.n_numbers :] = 0
            if positions.size:
                active, columns = np.unique(positions, return_inverse=True)
                gradients[0][active] = (
                    scatter(
                        batch.shares, columns.reshape(positions.shape), len(active)
                    ).T
                    @ delta
                )

        return activations[-1], backward


@dataclass(frozen=True)
class Trainer:
    """Minimizes ``loss`` with mini-batch Adam.

    ``summarize`` aggregates a shard's per-row metrics into an array that can be summed across shards.
    """

    network: Network
    loss: Loss
    summarize: Callable[[Examples, np.ndarray], np.ndarray]
    learning_rate: float
    batch_size: int
    seed: int

    def epochs(self, shards: Blocks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Train indefinitely, yielding the weights and the sum of the shard summaries after each epoch."""
        state = init_adam_state(
            self.network.starting_weights(np.random.default_rng(self.seed))
        )
        n_steps = 0
        input_state, dense_state = split_adam_state(self.network, state)
        for epoch in count():
            (totals,) = shards.totals(
                partial(self._train_shard, epoch, n_steps), [state]
            )
            (
                input_sums,
                input_row_counts,
                dense_sums,
                n_rows,
                weighted_steps,
                summary,
            ) = totals
            input_state[input_sums.rows] = (
                input_sums.values / input_row_counts.values[:, None, None]
            )
            dense_state[:] = dense_sums / n_rows
            n_steps += round(weighted_steps / n_rows)
            yield state[0].copy(), summary

    def resume(
        self,
        shard: Examples,
        state: np.ndarray,
        epoch: int,
        n_steps: int,
        shard_no: int,
    ) -> list:
        """Train one epoch on a shard whose slots and ``state`` cover only its :meth:`Network.own_inputs`.

        Returns the new state as split by :func:`split_adam_state`, the row count, the step count and the summary.
        The state and step count are multiplied by the row count for weighted averaging.
        """
        network = replace(
            self.network, n_indicators=int(shard.slots.max(initial=-1)) + 1
        )
        rng = np.random.default_rng([self.seed, epoch, shard_no])
        flat_gradient = np.empty_like(state[0])
        weights, gradients = (
            split_weights(flat, network.shapes) for flat in (state[0], flat_gradient)
        )
        shuffled = shard[rng.permutation(len(shard))]
        metrics = []
        for step_no, batch in enumerate(shuffled.chunks(self.batch_size), n_steps + 1):
            outputs, backward = network.run(weights, batch, rng)
            output_gradient, batch_metrics = self.loss(batch, outputs)
            backward(output_gradient, gradients)
            adam_step(state, flat_gradient, step_no, self.learning_rate)
            metrics.append(batch_metrics)
        state *= len(shard)
        summary = self.summarize(shuffled, np.concatenate(metrics))
        return [
            *split_adam_state(network, state),
            len(shard),
            len(metrics) * len(shard),
            summary,
        ]

    def _train_shard(
        self,
        epoch: int,
        n_steps: int,
        shard: Examples,
        state: np.ndarray,
        shard_no: int,
    ) -> list:
        (inputs, shard), (input_state, dense_state) = self.network.own_inputs(
            shard
        ), split_adam_state(self.network, state)
        input_state, *rest = self.resume(
            shard,
            merge_adam_state(input_state[inputs], dense_state),
            epoch,
            n_steps,
            shard_no,
        )
        return [
            SparseRows(inputs, input_state),
            SparseRows(inputs, np.full(len(inputs), len(shard))),
            *rest,
        ]


class BroadcastTraining:
    """Like :class:`~auditcast.models.sliced_adam.SlicedTraining`, for state small enough to go through the driver."""

    def __init__(self, trainer: Trainer, train: Blocks, held_out: Blocks):
        self._network = trainer.network
        self._cached = ExitStack()
        self._latest = None
        self._kept = None
        self._epochs = trainer.epochs(self._cached.enter_context(train))
        self._held_out = self._cached.enter_context(held_out)

    def close(self) -> None:
        self._cached.close()

    def run_epoch(self, validate: Callable, finalize: Callable) -> tuple:
        (self._latest, summary), network = next(self._epochs), self._network
        (totals,) = self._held_out.totals(
            lambda shard, weights, _: [validate(network, shard, weights)],
            [self._latest],
        )
        return finalize(summary), totals and finalize(totals[0])

    def keep(self) -> None:
        self._kept = self._latest

    def kept_weights(self) -> np.ndarray:
        return self._kept


def merge_adam_state(input_state: np.ndarray, dense_state: np.ndarray) -> np.ndarray:
    """Reassemble the Adam state from the parts returned by :func:`split_adam_state`."""
    return np.ascontiguousarray(
        np.hstack(
            [input_state.swapaxes(0, 1).reshape(len(dense_state), -1), dense_state]
        )
    )


def split_adam_state(
    network: Network, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the Adam state into views for the first weight matrix (one row per input) and for all other weights."""
    first_shape = network.shapes[0]
    input_state, dense_state = np.split(state, [math.prod(first_shape)], axis=1)
    return input_state.reshape(len(state), *first_shape).swapaxes(0, 1), dense_state


def _activate(
    pre_activation: np.ndarray, activation: str | None
) -> tuple[np.ndarray, np.ndarray | float]:
    """Apply the activation to ``pre_activation`` in place, and return the output and its derivative."""
    if activation == "relu":
        return np.maximum(pre_activation, 0, out=pre_activation), pre_activation > 0
    if activation == "tanh":
        output = np.tanh(pre_activation, out=pre_activation)
        return output, 1 - output * output
    return pre_activation, 1.0
