"""Column conversions between Spark's Arrow batches and NumPy."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from auditcast.runtime import ship_package


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column without nulls to a NumPy vector."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = to_vector(values.flatten())
    return flat.reshape(len(values), len(flat) // max(len(values), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns declared in ``extra_ddl`` appended."""
    return StructType(df.schema.fields + StructType.fromDDL(extra_ddl).fields)


def flat_map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch of ``df`` and flatten the results."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for batch in batches:
            if batch.num_rows:
                yield from func(batch)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


@cache
def freeze_imports() -> None:
    """Exclude existing objects, including imported modules, from garbage collection.

    Workers collect garbage after every task, and scanning the imported modules takes longer than a short task.
    """
    gc.freeze()
