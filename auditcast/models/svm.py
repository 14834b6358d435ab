"""Soft-margin support vector machines with a linear or RBF kernel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from auditcast.models import linear
from auditcast.models.base import Classifier, Model, TrainingData
from auditcast.models.scoring import apply_model


@dataclass(frozen=True)
class SupportVectorMachine(Classifier):
    """Minimises ``c`` times the summed hinge loss plus half the squared norm. The score is the signed margin.

    The ``rbf`` kernel is ``exp(-gamma * squared distance)``, approximated from ``n_landmarks`` training rows as
    described in :mod:`auditcast.models.linear`. The ``linear`` kernel ignores ``gamma``. The hinge loss is smoothed
    over a width of ``smoothing``, and fitting runs until it converges to ``tol``, with no iteration limit.
    """

    threshold: ClassVar[float] = 0.0

    c: float = 10.0
    gamma: float = 0.1
    kernel: str = "rbf"
    tol: float = 1e-4
    smoothing: float = 0.1
    n_landmarks: int = 256

    def __post_init__(self):
        if self.kernel not in ("linear", "rbf"):
            raise ValueError(f"kernel must be linear or rbf, not {self.kernel!r}")

    def fit(self, data: TrainingData) -> MarginModel:
        return MarginModel(
            linear.fit_single_objective(
                data, self._objective(), partial(linear.hinge_loss, self.smoothing)
            )
        )

    @classmethod
    def held_out_scores(
        cls, splits: Sequence[TrainingData], candidates: Sequence[SupportVectorMachine]
    ) -> DataFrame:
        if (
            len(
                {
                    (candidate.smoothing, candidate.n_landmarks)
                    for candidate in candidates
                }
            )
            > 1
        ):
            return super().held_out_scores(splits, candidates)
        loss = partial(linear.hinge_loss, candidates[0].smoothing)
        return linear.held_out_margins(
            splits, [candidate._objective() for candidate in candidates], loss
        )

    def _objective(self) -> linear.Objective:
        gamma = self.gamma if self.kernel == "rbf" else None
        return linear.Objective(
            self.c, gamma, True, self.tol, n_landmarks=self.n_landmarks
        )


@dataclass(frozen=True)
class MarginModel(Model):
    """A fitted support vector machine."""

    models: linear.LinearModels

    def score(self, examples: DataFrame) -> DataFrame:
        return apply_model(examples, self.models, "score array<double>").withColumn(
            "score", col("score")[0]
        )
