"""DataFrame utilities shared by the corpus operators: checkpointing, skew-aware joins and sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct, to_json, xxhash64

from auditcast.functions.draws import random_uniform
from auditcast.operators import joins
from auditcast.operators.batches import freeze_imports, to_vector
from auditcast.runtime import ship_package, repartition_by_key, stage

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-field size estimate. Lookup tables only contain numbers, pairs of numbers and 128-bit digests.
FIELD_BYTES = 24
GROUPS_PER_BATCH = 128


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, immediately cleaning up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        if previous_value != "true":
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to a materialized lookup table with one row per ``join_key`` and its frequency in ``n_rows``.

    Hot keys are salted using ``salt_columns`` to spread their rows across tasks.
    """
    return joins.lookup_join(
        df,
        lookup_df,
        [join_key],
        _estimate_size_bytes(lookup_df),
        salt_columns,
        frequency="n_rows",
    )


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, id_column: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow lookup table of unique ids, broadcasting the table if it is small enough."""
    checkpointed = checkpoint_to_storage(lookup_df)
    return df.join(
        (
            broadcast(checkpointed)
            if _estimate_size_bytes(checkpointed) <= joins.BROADCAST_BYTES
            else checkpointed
        ),
        id_column,
        how,
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, chosen by content hash regardless of row order.

    Only the ids are shuffled unless there are duplicates.
    """
    key = col(id_column).alias("key")
    valid_df = df.filter(col(id_column).isNotNull())
    if valid_df.groupBy(key).count().filter(col("count") > 1).count() == 0:
        return valid_df
    keyed_df = valid_df.select(key, struct("*").alias("row"))
    return checkpoint_to_storage(
        keyed_df.groupBy("key")
        .agg(max_by("row", xxhash64(to_json("row"))).alias("row"))
        .select("row.*")
    )


def bounded_sample(
    df: DataFrame, limit: int, population_size: Column | int, *key: Column | str
) -> DataFrame:
    """Sample at most ``limit`` rows deterministically by hashing ``key``.

    ``population_size`` is the total row count. Pass the size of each row's stratum instead to sample strata equally.
    """
    expected_rank = random_uniform(0, "sample", *key) * population_size
    return df.filter(expected_rank < 2 * limit).orderBy(expected_rank).limit(limit)


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group by the integer ``key_columns`` and apply ``func`` to each group. The caller must bound group sizes.

    Groups are sliced from sorted batches. ``applyInArrow`` opens a stream per group, and that overhead dominates
    when most groups have only two or three rows.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([to_vector(batch[name]) for name in key_columns])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield keys[start].tolist(), batch[start:end]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        groups = (
            [batch for _, batch in keyed_batches]
            for _, keyed_batches in groupby(split_by_key(batches), itemgetter(0))
        )
        results = (
            func(pa.Table.from_batches(group_batches)) for group_batches in groups
        )
        while chunk := list(islice(results, GROUPS_PER_BATCH)):
            yield from pa.concat_tables(chunk).combine_chunks().to_batches()

    ship_package(df.sparkSession)
    return (
        repartition_by_key(df, *key_columns)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(process_partition, schema)
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to handle special characters in their names."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.count() * len(df.columns) * FIELD_BYTES
