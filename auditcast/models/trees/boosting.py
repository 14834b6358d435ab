"""Training of boosted models on Spark, individually or many in parallel.

Boosting runs thousands of sequential Spark aggregations over all training rows, regardless of dataset size. A
hyperparameter search would run millions, so its candidates can set ``fit_rows``: they then train in parallel, one task
each, on a sample of at most that many labelled rows. Binning, validation and scoring always use all rows.
"""

from __future__ import annotations

import logging
import pickle
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from auditcast.models.base import (
    HELD_OUT_SCORES_SCHEMA,
    NUMERICAL_FAILURES,
    Classifier,
    Model,
    TrainingData,
)
from auditcast.models.descent import stable_sigmoid
from auditcast.models.scoring import apply_model
from auditcast.models.trees.binning import (
    Binning,
    BinnedTable,
    held_out_cells,
    sampled_cells,
    training_cells,
)
from auditcast.models.trees.cells import (
    LocalBinnedDataset,
    BinnedBlock,
    BinnedDataset,
    DistributedBinnedDataset,
)
from auditcast.models.trees.growth import SymmetricTree, Tree
from auditcast.operators.batches import flat_map_batches
from auditcast.operators.joins import cogroup_by_cell
from auditcast.runtime import run_concurrently, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ensemble:
    """Boosted trees. The log odds of fraud are ``scale`` times the sum of their predictions."""

    binning: Binning
    trees: list[Tree | SymmetricTree]
    scale: float = 1.0

    def probabilities(self, bins: np.ndarray) -> np.ndarray:
        """Return the fraud probability of each example from its binned features."""
        return stable_sigmoid(
            self.scale * sum(tree.predict(self.binning, bins) for tree in self.trees)
        )

    def __call__(self, examples: pa.RecordBatch) -> np.ndarray:
        return self.probabilities(self.binning.bins(examples))


@dataclass(frozen=True)
class BoostedModel(Model):
    """A fitted ensemble and its binned training data."""

    ensemble: Ensemble
    table: BinnedTable

    def score(self, examples: DataFrame) -> DataFrame:
        return apply_model(examples, self.ensemble)

    def history(self) -> DataFrame:
        """Return the training loss after each tree as ``round_no, logloss``, computed in one pass over the cells."""
        binning = self.ensemble.binning
        trees = self.ensemble.trees
        scale = self.ensemble.scale

        def compute_staged_losses(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            block = BinnedBlock(batch)
            margins = accumulate(tree.predict(binning, block.bins) for tree in trees)
            loss_sign = 1 - 2 * block.label
            losses = [
                block.weight @ np.logaddexp(0, scale * loss_sign * margin)
                for margin in margins
            ]
            rounds = np.arange(len(trees), dtype=np.int32)
            weights = np.full(len(trees), block.weight.sum())
            yield pa.record_batch(
                {"round_no": rounds, "loss": losses, "weight": weights}
            )

        losses_df = flat_map_batches(
            self.table.cells,
            compute_staged_losses,
            "round_no int, loss double, weight double",
        )
        return losses_df.groupBy("round_no").agg(
            (F.sum("loss") / F.sum("weight")).alias("logloss")
        )


class Booster(Classifier):
    """Base class for boosting methods, implemented against :class:`~auditcast.models.trees.cells.BinnedDataset`."""

    max_bins: int
    fit_rows: int | None

    @abstractmethod
    def boost(self, dataset: BinnedDataset) -> Ensemble:
        """Train all trees and return the ensemble."""

    def fit(self, data: TrainingData) -> BoostedModel:
        table = data.view(training_cells, self.max_bins)
        if self.fit_rows is None:
            with closing(DistributedBinnedDataset(table, data.n_rows)) as dataset:
                return BoostedModel(self.boost(dataset), table)
        if not (ensemble_rows := _fit_sample_ensembles([data], [self]).collect()):
            raise ArithmeticError(f"Fitting {self} failed")
        return BoostedModel(pickle.loads(ensemble_rows[0].ensemble), table)

    @classmethod
    def held_out_scores(
        cls, splits: Sequence[TrainingData], candidates: Sequence[Booster]
    ) -> DataFrame:
        """Score every candidate on each split's held-out rows.

        Candidates that share ``max_bins`` and a ``fit_rows`` limit are fitted in one job and scored in another.
        """
        (max_bins, fit_rows), *other_configs = {
            (candidate.max_bins, candidate.fit_rows) for candidate in candidates
        }
        if fit_rows is None or other_configs:
            return super().held_out_scores(splits, candidates)
        ensembles_df = materialize(_fit_sample_ensembles(splits, candidates))
        n_candidates = len(candidates)

        def score_group(cells: pa.Table, ensembles: pa.Table) -> pa.Table:
            if not (cells.num_rows and ensembles.num_rows):
                return pa.table({})
            keys = divmod(cells["cell"][0].as_py(), n_candidates)
            scores = pickle.loads(ensembles["ensemble"][0].as_buffer()).probabilities(
                BinnedBlock(cells).bins
            )
            columns = [
                *(np.full(len(scores), key, np.int32) for key in keys),
                cells["label"],
                scores,
                cells["weight"],
            ]
            return pa.table(
                columns, names=["split_no", "candidate_no", "label", "score", "weight"]
            )

        held_out_dfs = run_concurrently(
            ensembles_df.sparkSession,
            lambda data: data.view(held_out_cells, max_bins),
            splits,
        )
        replicated_df = _replicate_per_candidate(held_out_dfs, n_candidates)
        return cogroup_by_cell(
            replicated_df,
            ensembles_df,
            score_group,
            HELD_OUT_SCORES_SCHEMA,
            len(splits) * n_candidates,
            visitor_id="bins",
        )


def _fit_sample_ensembles(
    splits: Sequence[TrainingData], candidates: Sequence[Booster]
) -> DataFrame:
    """Fit every candidate on a sample of each split.

    Returns one pickled ``ensemble`` per fit, with the fit index in ``cell``. Fits that fail numerically are omitted.
    """
    spark = splits[0].train.sparkSession
    max_bins = candidates[0].max_bins
    fit_rows = candidates[0].fit_rows
    samples = run_concurrently(
        spark, lambda data: data.view(sampled_cells, max_bins, fit_rows), splits
    )
    binnings = [data.view(Binning.fit, max_bins) for data in splits]

    def fit_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for fit_no, sample in zip(batch["cell"].to_pylist(), batch["cells"]):
            split_no, candidate_no = divmod(fit_no, len(candidates))
            dataset = LocalBinnedDataset(
                binnings[split_no], pa.RecordBatch.from_struct_array(sample.values)
            )
            try:
                ensemble = candidates[candidate_no].boost(dataset)
            except NUMERICAL_FAILURES:
                logger.exception("Fitting %s failed", candidates[candidate_no])
            else:
                yield pa.record_batch(
                    {
                        "cell": pa.array([fit_no], pa.int32()),
                        "ensemble": [pickle.dumps(ensemble)],
                    }
                )

    fits_df = _replicate_per_candidate(samples, len(candidates)).repartitionById(
        len(splits) * len(candidates), "cell"
    )
    return flat_map_batches(fits_df, fit_batch, "cell int, ensemble binary")


def _replicate_per_candidate(
    split_dfs: Sequence[DataFrame], n_candidates: int
) -> DataFrame:
    """Replicate each split's rows once per candidate, with the fit index in ``cell``."""
    union_df = reduce(
        DataFrame.union,
        (df.withColumn("cell", lit(i)) for i, df in enumerate(split_dfs)),
    )
    first_fit_no = col("cell") * n_candidates
    return union_df.withColumn(
        "cell", explode(sequence(first_fit_no, first_fit_no + n_candidates - 1))
    )
