"""Batch inference with a broadcast NumPy model."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from auditcast.models.base import passthrough_columns
from auditcast.operators.batches import extend_schema, flat_map_batches, from_matrix

MAX_MODEL_BYTES = 1 << 30


def require_broadcastable(n_bytes: int) -> None:
    """Raise ``ValueError`` if the model exceeds ``MAX_MODEL_BYTES``. This also aborts a hyperparameter search."""
    if n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {n_bytes} bytes is too large to broadcast; choose smaller settings"
        )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Validate the model's serialised size and broadcast it."""
    require_broadcastable(len(pickle.dumps(model, pickle.HIGHEST_PROTOCOL)))
    return spark.sparkContext.broadcast(model)


def apply_model(
    examples: DataFrame,
    model: Callable[[pa.RecordBatch], np.ndarray],
    output_ddl: str = "score double",
) -> DataFrame:
    """Replace the feature columns with the per-batch output of ``model``: a vector, or a matrix for an array column."""
    model_broadcast = broadcast_model(examples.sparkSession, model)
    passthrough = passthrough_columns(examples)
    schema = extend_schema(examples.select(*passthrough), output_ddl)

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        result = model_broadcast.value(batch).astype(float)
        values = from_matrix(result) if result.ndim == 2 else pa.array(result)
        yield batch.select(passthrough).append_column(schema.names[-1], values)

    return flat_map_batches(examples, score_batch, schema)
