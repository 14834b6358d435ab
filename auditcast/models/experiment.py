"""Train, evaluate and apply classifiers on a single split of the encoded reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from auditcast.functions.class_metrics import predicted_class
from auditcast.functions.values import is_inspected
from auditcast.models.base import Classifier, Model, TrainingData
from auditcast.operators import evaluation
from auditcast.operators.features import (
    FeatureModel,
    FeatureOptions,
    get_usable_reports,
)
from auditcast.operators.splits import SCORE, TRAIN, VALID, holdout_cohort
from auditcast.runtime import ensure_min_partitions, stage


class Experiment:
    """A fixed split of the usable reports into training, validation and scoring cohorts.

    Attributes:
        reports: All usable reports, with ``label``, ``price`` and ``cohort``.
        labelled: The training and validation reports, materialized because training reads them repeatedly.
    """

    def __init__(
        self, encoded_df: DataFrame, validation_fraction: float = 0.2, seed: int = 42
    ):
        usable_df = get_usable_reports(encoded_df)
        labelled_df = stage(usable_df.filter(is_inspected()))
        cohort = holdout_cohort(labelled_df, validation_fraction, seed)
        self.reports = usable_df.withColumn("cohort", cohort)
        self.labelled = labelled_df.withColumn("cohort", cohort)
        counts = self.labelled.groupBy("cohort", "label").count().collect()
        self._counts = {(cohort, label): n_rows for cohort, label, n_rows in counts}

    def cohort(self, name: str) -> DataFrame:
        """Return the reports in the named cohort."""
        return (self.reports if name == SCORE else self.labelled).filter(
            col("cohort") == name
        )

    def size(self, cohort: str) -> int:
        """Return the number of reports in the training or validation cohort."""
        return sum(self._counts.get((cohort, label), 0) for label in (0, 1))

    def has_both_classes(self, *cohorts: str) -> bool:
        """Return whether every given cohort contains both ok and fraud reports."""
        return all(
            (cohort, label) in self._counts for cohort in cohorts for label in (0, 1)
        )

    def training_data(self, options: FeatureOptions = FeatureOptions()) -> TrainingData:
        """Fit features on the training cohort and balance its classes, holding out the validation cohort."""
        if not self.has_both_classes(TRAIN):
            raise ValueError("Training needs both ok and fraud reports")
        return TrainingData.prepare(self.cohort(TRAIN), self.cohort(VALID), options)

    def train(self, classifier: Classifier, data: TrainingData) -> TrainedClassifier:
        """Fit a classifier on this experiment's :meth:`training_data`."""
        return TrainedClassifier(
            self, data.features, classifier.fit(data), classifier.threshold
        )


@dataclass(frozen=True)
class TrainedClassifier:
    """A model together with the features and the split it was trained with."""

    experiment: Experiment
    features: FeatureModel
    model: Model
    threshold: float

    def apply(self, reports_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Score the reports and return ``row_id, cohort, label, score, prediction`` plus ``extra_cols``."""
        scored_df = self.model.score(
            self.features.examples(
                ensure_min_partitions(reports_df), "cohort", *extra_cols
            )
        )
        prediction = predicted_class("score", self.threshold).alias("prediction")
        return scored_df.select(
            "row_id", "cohort", "label", "score", prediction, *extra_cols
        )

    def evaluate(self) -> DataFrame:
        """Return one row of counts and metrics for the training (before oversampling) and validation reports."""
        return evaluation.build_cohort_report(
            evaluation.confusion(self.apply(self.experiment.labelled), ["cohort"]), []
        )

    def predict(self) -> DataFrame:
        """Return ``row_id, score, prediction`` for the uninspected reports."""
        return self.apply(self.experiment.cohort(SCORE)).drop("cohort", "label")
