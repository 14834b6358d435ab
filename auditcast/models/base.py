"""Shared training data container and base classes for classifiers and fitted models."""

from __future__ import annotations

import logging
import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import product
from typing import ClassVar, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from auditcast.functions.class_metrics import DEFAULT_THRESHOLD
from auditcast.operators.features import FeatureModel, FeatureOptions
from auditcast.operators.oversampling import balance_classes
from auditcast.runtime import run_concurrently, create_empty_df, materialize

View = TypeVar("View")

FEATURE_COLUMNS = ("numbers", "slots", "neighbor_slots", "u")
HELD_OUT_SCORES_SCHEMA = (
    "split_no int, candidate_no int, label int, score double, weight bigint"
)
MAX_SHARD_ROWS = 1 << 20
NUMERICAL_FAILURES = (ArithmeticError, np.linalg.LinAlgError)

logger = logging.getLogger(__name__)


@dataclass
class TrainingData:
    """A train/held-out split of labelled reports, featurized for use by any classifier.

    Attributes:
        features: The feature model, fitted on the training reports before oversampling.
        train: Class-balanced examples, deterministically sharded and sorted.
        held_out: Evaluation examples, which are never used to fit the features.
        n_rows: The number of rows in ``train``.
    """

    features: FeatureModel
    train: DataFrame
    held_out: DataFrame
    n_rows: int
    _views: dict = field(default_factory=dict, init=False, repr=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def prepare(
        cls, train_df: DataFrame, held_out_df: DataFrame, options: FeatureOptions
    ) -> TrainingData:
        """Fit the features on the usable reports in ``train_df`` and balance their classes."""
        features = FeatureModel.fit(train_df, options)
        balanced_df, n_rows = balance_classes(materialize(features.examples(train_df)))
        return cls(
            features,
            materialize_shards(balanced_df, n_rows, "row_id", "copy_no"),
            features.examples(held_out_df),
            n_rows,
        )

    @property
    def n_numbers(self) -> int:
        """The number of numeric features in the ``numbers`` column."""
        return len(self.features.options.number_columns)

    @property
    def n_slots(self) -> int:
        """The length of the indicator vector."""
        return self.features.n_slots

    def view(self, build_fn: Callable[..., View], *args: Hashable) -> View:
        """Return ``build_fn(self, *args)``, memoized so that all fits on this split share their input."""
        with self._locks.setdefault((build_fn, args), threading.Lock()):
            if (build_fn, args) not in self._views:
                self._views[build_fn, args] = build_fn(self, *args)
            return self._views[build_fn, args]


def materialize_shards(df: DataFrame, n_rows: int, *key_columns: str) -> DataFrame:
    """Repartition and sort roughly ``n_rows`` rows by ``key_columns``, and materialize them as training shards.

    Each shard returns a model-sized update per pass, so the shard count grows with the square root of the row count
    until shards reach ``MAX_SHARD_ROWS``. It is independent of the cluster, which keeps models reproducible.
    """
    n_shards = max(
        math.ceil(math.sqrt(n_rows / 600)), math.ceil(n_rows / MAX_SHARD_ROWS), 1
    )
    return materialize(
        df.repartition(n_shards, *key_columns).sortWithinPartitions(*key_columns)
    )


def stored_held_out(data: TrainingData) -> DataFrame:
    """Materialize the held-out examples for reuse, estimating their count as a fraction of the training rows."""
    return materialize_shards(data.held_out, data.n_rows // 8, "row_id")


def explode_candidate_scores(
    scored_df: DataFrame, split_no: int, candidate_nos: list[int]
) -> DataFrame:
    """Explode a ``score`` array with one element per candidate into ``HELD_OUT_SCORES_SCHEMA`` rows."""
    with_candidates_df = scored_df.withColumn(
        "candidate_no", lit(candidate_nos).cast("array<int>")
    )
    exploded_df = with_candidates_df.select(
        "label", inline(arrays_zip("candidate_no", "score"))
    )
    return exploded_df.withColumns(
        {"split_no": lit(split_no), "weight": lit(1).cast("bigint")}
    )


def passthrough_columns(examples_df: DataFrame) -> list[str]:
    """Return the non-feature columns, which scoring passes through unchanged."""
    return [name for name in examples_df.columns if name not in FEATURE_COLUMNS]


def indicator_entries(examples_df: DataFrame) -> Column:
    """Return the non-zero entries of each example's indicator vector as ``(slot, share)`` structs in slot order."""

    def make_entry(slot: Column, share: Column) -> Column:
        return struct(slot.alias("slot"), share.alias("share"))

    def interpolate(slot: Column, neighbor_slot: Column) -> Column:
        entries = array(
            make_entry(slot, 1 - col("u")), make_entry(neighbor_slot, col("u"))
        )
        return when(slot == neighbor_slot, array(make_entry(slot, lit(1.0)))).otherwise(
            sort_array(entries)
        )

    if "neighbor_slots" not in examples_df.columns:
        return transform("slots", lambda slot: make_entry(slot, lit(1.0)))
    return flatten(zip_with("slots", coalesce("neighbor_slots", "slots"), interpolate))


class Model(ABC):
    """A fitted classifier."""

    @abstractmethod
    def score(self, examples: DataFrame) -> DataFrame:
        """Replace the feature columns with ``score``, where higher values mean fraud is more likely."""

    def history(self) -> DataFrame | None:
        """Return the training history, or ``None`` if the model doesn't record one."""
        return None


class Classifier(ABC):
    """A learning algorithm and its hyperparameters. A score above ``threshold`` predicts fraud."""

    threshold: ClassVar[float] = DEFAULT_THRESHOLD

    @abstractmethod
    def fit(self, data: TrainingData) -> Model:
        """Fit a model on ``data.train``, which must contain both classes."""

    @classmethod
    def held_out_scores(
        cls, splits: Sequence[TrainingData], candidates: Sequence[Classifier]
    ) -> DataFrame:
        """Fit every candidate on every split, and score that split's held-out examples.

        The result follows ``HELD_OUT_SCORES_SCHEMA``; each row represents ``weight`` examples. Fits that fail
        numerically are logged and skipped; any other error is raised. Subclasses override this to share work
        between fits.
        """

        def fit_and_score(indices: tuple[int, int]) -> DataFrame | None:
            data = splits[indices[0]]
            candidate = candidates[indices[1]]
            try:
                scored_df = candidate.fit(data).score(data.view(stored_held_out))
            except NUMERICAL_FAILURES:
                logger.exception("Fitting %s failed", candidate)
                return None
            return scored_df.select(*map(lit, indices), "label", "score", lit(1))

        spark = splits[0].train.sparkSession
        results = run_concurrently(
            spark, fit_and_score, product(range(len(splits)), range(len(candidates)))
        )
        return reduce(
            DataFrame.union,
            (df for df in results if df is not None),
            create_empty_df(spark, HELD_OUT_SCORES_SCHEMA),
        )
