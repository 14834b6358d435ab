import pickle
from dataclasses import replace
from itertools import count

import numpy as np
import pytest

from auditcast.models import blocks
from auditcast.models.blocks import Blocks, Examples
from auditcast.models.descent import (
    EarlyStopping,
    init_adam_state,
    adam_step,
    init_weights,
    split_weights,
)
from auditcast.models.feedforward import Layer, Network, Trainer
from auditcast.plans.fraud.full_fits import autoencoder_reconstruct
from auditcast.runtime import materialize
from tests.support import load, standardise, to_pandas, get_usable_reports_pandas


def assert_gradient_matches_finite_differences(shapes, forward):
    rng = np.random.default_rng(0)
    params = init_weights(shapes, rng).astype(float)
    params += rng.normal(0, 0.1, len(params))
    gradient = np.full_like(params, np.nan)
    outputs, backward = forward(split_weights(params, shapes))
    output_gradient = rng.normal(size=outputs.shape)
    backward(output_gradient, split_weights(gradient, shapes))

    def loss(weights):
        return (forward(split_weights(weights, shapes))[0] * output_gradient).sum()

    numerical_gradient = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(params))
    ]
    assert np.allclose(gradient, numerical_gradient, atol=1e-6)


def test_feed_forward_gradients_with_dropout_and_indicators():
    rng = np.random.default_rng(1)
    network = Network(
        (Layer(6, "tanh", 0.3), Layer(5, "relu"), Layer(2, None)),
        n_numbers=3,
        n_indicators=7,
    )
    batch = Examples(
        rng.normal(size=(9, 3)),
        rng.integers(0, 7, (9, 4)),
        rng.random((9, 4)),
        np.zeros(9),
    )
    assert_gradient_matches_finite_differences(
        network.shapes, lambda w: network.run(w, batch, np.random.default_rng(2))
    )


def test_adam_step_matches_reference_formula():
    state = init_adam_state(np.ones(3))
    weights = np.ones(3)
    first_moment = 0
    second_moment = 0
    for step_no, gradient in enumerate(np.random.default_rng(0).normal(size=(5, 3)), 1):
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.01
            * first_moment
            / (1 - 0.9**step_no)
            / np.sqrt(second_moment / (1 - 0.999**step_no))
        )
        adam_step(state, gradient, step_no, 0.01)
    assert np.allclose(state[0], weights)


def test_single_partition_training_matches_sequential_adam(indicator_data):
    def loss_fn(batch, outputs):
        return (outputs - batch.labels[:, None]) / len(batch), outputs[:, 0]

    train_df = materialize(indicator_data.train.where("row_id % 9 = 0").coalesce(1))
    examples = Examples.from_arrow(train_df.toArrow())
    network = Network(
        (Layer(6, "relu", 0.2), Layer(1, None)),
        indicator_data.n_numbers,
        indicator_data.n_slots,
    )
    assert len(np.unique(examples.slots)) < network.n_indicators
    trainer = Trainer(
        network, loss_fn, lambda _, metrics: metrics.sum(), 0.001, 100, seed=0
    )

    state = init_adam_state(network.starting_weights(np.random.default_rng(0)))
    step_counter = count(1)
    for epoch, (weights, _) in zip(
        range(3), trainer.epochs(Blocks.pack([train_df], Examples.from_arrow))
    ):
        rng = np.random.default_rng([0, epoch, 0])
        gradient = np.empty_like(weights)
        for batch in examples[rng.permutation(len(examples))].chunks(100):
            outputs, backward = network.run(
                split_weights(state[0], network.shapes), batch, rng
            )
            backward(
                loss_fn(batch, outputs)[0], split_weights(gradient, network.shapes)
            )
            adam_step(state, gradient, next(step_counter), 0.001)
        assert np.allclose(weights, state[0], atol=1e-6)


def test_early_stopping_counts_epochs_without_strict_improvement():
    early_stopping = EarlyStopping(patience=2)
    history = [
        (early_stopping.observe(loss), early_stopping.is_due)
        for loss in (3, 4, 2, 2, 5)
    ]
    assert history == [
        (True, False),
        (False, False),
        (True, False),
        (False, False),
        (False, True),
    ]


def test_block_totals_with_multilevel_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_SUMMANDS", 3)
    dfs = [materialize(spark.range(n, numPartitions=11)) for n in (100, 5, 0)]
    packed = Blocks.pack(dfs, lambda rows: rows["id"].to_numpy())
    assert packed.totals(lambda ids, factor, _: [ids.sum() * factor], [2, 3, 4]) == [
        [9900],
        [30],
        None,
    ]


@pytest.mark.parametrize("exact", [False, True])
def test_driver_collects_one_total_per_table(spark, collected, exact):
    packed = Blocks.pack(
        [materialize(spark.range(100, numPartitions=20))] * 2,
        lambda rows: rows["id"].to_numpy(),
    )
    totals = packed.totals(
        lambda ids, factor, _: [np.full(10_000, ids.sum() * factor)],
        [1, 2],
        80_000,
        exact,
    )
    assert [set(total) for (total,) in totals] == [{4950}, {9900}]
    assert list(map(len, collected)) == [2]


def test_autoencoder_reconstructs_every_report(spark, medium_dir):
    reports = get_usable_reports_pandas(load(medium_dir, "coded_reports"))
    actual = to_pandas(autoencoder_reconstruct(spark, medium_dir), "row_id")
    inputs = np.stack(actual.inputs)
    outputs = np.stack(actual.reconstruction)
    is_labelled = reports.label.notna()
    assert np.allclose(
        inputs,
        standardise(reports[["id", "prod", "quant", "val", "price"]], is_labelled),
    )
    assert np.abs(outputs).max() <= 1 and np.allclose(
        actual.mse, ((inputs - outputs) ** 2).mean(axis=1)
    )
    assert (
        len(np.unique(np.hstack([inputs, outputs]), axis=0))
        == len(np.unique(inputs, axis=0))
        < len(inputs)
    )
    assert actual.mse[is_labelled].mean() < 0.8


def test_adam_step_chunks_large_state_without_changing_result(monkeypatch):
    weights, gradient = np.random.default_rng(0).standard_normal(
        (2, 300_007), np.float32
    )
    actual = init_adam_state(weights)
    expected = init_adam_state(weights)
    chunk_sizes = []
    sqrt = np.sqrt
    for state_chunk, grad_chunk in zip(
        np.array_split(expected, 100, axis=1), np.array_split(gradient.copy(), 100)
    ):
        adam_step(state_chunk, grad_chunk, 1, 0.01)
    monkeypatch.setattr(
        np,
        "sqrt",
        lambda values, out: chunk_sizes.append(len(values)) or sqrt(values, out=out),
    )
    adam_step(actual, gradient, 1, 0.01)
    assert np.array_equal(actual, expected)
    assert sum(chunk_sizes) == len(weights) and max(chunk_sizes) < 50_000
