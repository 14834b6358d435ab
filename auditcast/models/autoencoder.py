"""A small autoencoder and a k-nearest-neighbours classifier that compares reports by their reconstructions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from auditcast.models.base import Classifier, Model, TrainingData, passthrough_columns
from auditcast.models.blocks import Blocks, Examples
from auditcast.models.descent import EarlyStopping, scatter
from auditcast.models.feedforward import Layer, Network, Trainer
from auditcast.models.scoring import apply_model
from auditcast.operators.neighbors import count_neighbor_votes
from auditcast.runtime import materialize


@dataclass(frozen=True)
class Autoencoder:
    """An autoencoder with ``hidden`` layers and a tanh output layer, trained on squared reconstruction error."""

    hidden: tuple[Layer, ...] = (
        Layer(16, "tanh", 0.2),
        Layer(8, "relu"),
        Layer(16, "relu", 0.2),
    )
    learning_rate: float = 1e-3
    batch_size: int = 256
    max_epochs: int = 100
    patience: int = 10
    seed: int = 0

    def fit(
        self, shards: DataFrame, n_numeric: int, n_slots: int = 0
    ) -> AutoencoderModel:
        """Train on sharded examples with early stopping on the loss, keeping the last epoch's weights."""
        network = Network(
            (*self.hidden, Layer(n_numeric + n_slots, "tanh")), n_numeric, n_slots
        )
        loss_fn = partial(_squared_error, network)
        trainer = Trainer(
            network,
            loss_fn,
            _sum_losses,
            self.learning_rate,
            self.batch_size,
            self.seed,
        )
        early_stopping = EarlyStopping(self.patience)
        with Blocks.pack([shards], Examples.from_arrow) as blocks:
            for weights, epoch_loss in islice(trainer.epochs(blocks), self.max_epochs):
                early_stopping.observe(epoch_loss)
                if early_stopping.is_due:
                    break
        return AutoencoderModel(network, weights)


@dataclass(frozen=True)
class AutoencoderModel:
    """A trained autoencoder."""

    network: Network
    weights: np.ndarray

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        outputs = self.network.predict(
            self.weights.astype(float), Examples.from_arrow(batch)
        )
        # Rounding error depends on a row's position in the batch. Cast to float32 so equal inputs give equal outputs.
        return outputs.astype(np.float32)

    def reconstruct(self, examples: DataFrame, output_column: str) -> DataFrame:
        """Replace the feature columns with their reconstruction, stored as an array in ``output_column``."""
        return apply_model(examples, self, f"{output_column} array<double>")


@dataclass(frozen=True)
class AutoencoderNeighbors(Classifier):
    """Scores a report by the fraud rate among the ``k`` training rows with the nearest reconstructions."""

    autoencoder: Autoencoder = Autoencoder()
    k: int = 3

    def fit(self, data: TrainingData) -> NeighborModel:
        reconstructor = self.autoencoder.fit(data.train, data.n_numbers, data.n_slots)
        # Synthetic rows share their source row's row_id, but breaking ties between neighbours requires unique ids.
        train = data.train.withColumn("row_id", xxhash64("copy_no", "row_id"))
        reference_points = reconstructor.reconstruct(train, "point").select(
            "row_id", "label", "point"
        )
        return NeighborModel(reconstructor, materialize(reference_points), self.k)


@dataclass(frozen=True)
class NeighborModel(Model):
    """A trained autoencoder and the reconstructed training rows used for nearest-neighbour scoring."""

    reconstructor: AutoencoderModel
    voters: DataFrame
    k: int

    def score(self, examples: DataFrame) -> DataFrame:
        votes = count_neighbor_votes(
            self.reconstructor.reconstruct(examples, "point"), self.voters, self.k
        )
        return votes.select(
            *passthrough_columns(examples),
            (col("fraud_votes") / col("n_voters")).alias("score"),
        )


def _squared_error(
    network: Network, batch: Examples, outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    targets = scatter(batch.shares, network.input_positions(batch), outputs.shape[1])
    targets[:, : network.n_numbers] = batch.numbers
    error = outputs - targets
    return error * (2 / error.size), (error * error).mean(axis=1)


def _sum_losses(_examples: Examples, losses: np.ndarray) -> np.ndarray:
    return losses.sum(dtype=float)
