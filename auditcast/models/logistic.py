"""L2-regularised logistic regression on numeric features and sparse indicators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from auditcast.functions.values import sigmoid
from auditcast.models import linear
from auditcast.models.base import Classifier, Model, TrainingData, passthrough_columns
from auditcast.models.scoring import require_broadcastable


@dataclass(frozen=True)
class LogisticRegression(Classifier):
    """Minimises ``c`` times the total log loss plus half the squared L2 norm of the feature weights, using L-BFGS.

    Training stops after ``max_iter`` iterations, or once the relative loss improvement over five iterations falls
    below ``tol``. Hyperparameter search trials and standalone fits take the same steps.
    """

    c: float = 1.0
    tol: float = 1e-6
    max_iter: int = 100
    fit_intercept: bool = True

    def fit(self, data: TrainingData) -> LogisticModel:
        (fitted,) = linear.fit_single_objective(
            data, self._objective(), linear.logistic_loss
        ).groups
        numeric_weights, slot_weights = np.split(fitted.weights[:, 0], [data.n_numbers])
        return LogisticModel(
            float(fitted.intercepts[0]),
            numeric_weights,
            slot_weights,
            len(data.features.slots_per_key),
        )

    @classmethod
    def held_out_scores(
        cls, splits: Sequence[TrainingData], candidates: Sequence[LogisticRegression]
    ) -> DataFrame:
        margins_df = linear.held_out_margins(
            splits, [clf._objective() for clf in candidates], linear.logistic_loss
        )
        return margins_df.withColumn("score", sigmoid("score"))

    def _objective(self) -> linear.Objective:
        return linear.Objective(
            self.c, None, self.fit_intercept, self.tol, self.max_iter
        )


@dataclass(frozen=True)
class LogisticModel(Model):
    """A fitted logistic model. Scores non-synthetic examples with one join per key and one expression, without UDFs."""

    intercept: float
    number_weights: np.ndarray
    slot_weights: np.ndarray
    n_keys: int

    def score(self, examples: DataFrame) -> DataFrame:
        weight_table = pa.table(
            {
                "slot": np.arange(len(self.slot_weights), dtype=np.int32),
                "weight": self.slot_weights,
            }
        )
        require_broadcastable(weight_table.nbytes)
        joined_df = examples
        terms = [
            col("numbers")[i] * weight
            for i, weight in enumerate(self.number_weights.tolist())
        ]
        for key_no in range(self.n_keys):
            weights_df = examples.sparkSession.createDataFrame(weight_table).toDF(
                f"_slot{key_no}", f"_weight{key_no}"
            )
            joined_df = joined_df.join(
                broadcast(weights_df),
                col("slots")[key_no] == col(f"_slot{key_no}"),
                "left",
            )
            terms.append(col(f"_weight{key_no}"))
        return joined_df.select(
            *passthrough_columns(examples),
            sigmoid(sum(terms, lit(self.intercept))).alias("score"),
        )
