"""Adapters for MLlib classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, sequence, size, struct, transform
from pyspark.sql.types import StructField, StructType

from auditcast.models.base import (
    Classifier,
    Model,
    TrainingData,
    indicator_entries,
    passthrough_columns,
)
from auditcast.runtime import materialize


@dataclass(frozen=True)
class EstimatorAdapter(Classifier):
    """Wraps any ``pyspark.ml`` estimator that reads ``features`` and ``label`` and outputs a ``probability`` column."""

    estimator: Estimator

    def fit(self, data: TrainingData) -> TransformerModel:
        return TransformerModel(
            self.estimator.fit(data.view(_training_vectors)), data.n_slots
        )


@dataclass(frozen=True)
class TransformerModel(Model):
    """A fitted ``pyspark.ml`` classifier."""

    transformer: Transformer
    n_slots: int

    def score(self, examples: DataFrame) -> DataFrame:
        scored_df = self.transformer.transform(with_vectors(examples, self.n_slots))
        return scored_df.select(
            *passthrough_columns(examples),
            vector_to_array(col("probability"))[1].alias("score"),
        )


def with_vectors(examples: DataFrame, n_slots: int) -> DataFrame:
    """Replace the feature columns with a ``features`` vector: numeric features first, then any indicators, kept sparse."""
    passthrough = passthrough_columns(examples)
    if not n_slots:
        return examples.select(
            *passthrough, array_to_vector(col("numbers")).alias("features")
        )
    n_numeric = size("numbers")
    entries = col("entries")
    indices = concat(
        sequence(lit(0), n_numeric - 1),
        transform(entries, lambda e: e.slot + n_numeric),
    )
    vector = struct(
        lit(0).cast("tinyint").alias("type"),
        (n_numeric + n_slots).alias("size"),
        indices.alias("indices"),
        concat("numbers", entries["share"]).alias("values"),
    )
    struct_df = examples.withColumn("entries", indicator_entries(examples)).select(
        *passthrough, vector.alias("features")
    )
    # No SQL function builds a sparse vector, so build its underlying struct and retype it with an Arrow round trip.
    schema = StructType(
        [*struct_df.schema.fields[:-1], StructField("features", VectorUDT())]
    )
    return struct_df.mapInArrow(lambda batches: batches, schema)


def _training_vectors(data: TrainingData) -> DataFrame:
    return materialize(
        with_vectors(data.train, data.n_slots).select("label", "features")
    )
