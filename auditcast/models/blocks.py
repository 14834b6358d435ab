"""Training rows packed into one NumPy block per partition, for iterative algorithms.

Packing once avoids converting Spark rows on every pass. The packed DataFrame keeps its lineage back to a
checkpoint, so blocks can be recomputed if an executor is lost.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, spark_partition_id

from auditcast.models.descent import downcast_if_safe
from auditcast.models.scoring import require_broadcastable
from auditcast.operators.batches import (
    flat_map_batches,
    freeze_imports,
    to_matrix,
    to_vector,
)
from auditcast.runtime import ship_package

MAX_BLOCKS_PER_TASK = 8

# Limits on the count and total size of the partial sums that one task or process reduces.
MAX_SUMMANDS = 128
MAX_SUMMAND_BYTES = 256 << 20
# Requests up to this size are sent in the task closure, which is faster than a broadcast.
MAX_INLINE_BYTES = 512 << 10
# Results within either limit are collected directly to the driver. Otherwise they are reduced on the executors.
FEW_BLOCKS = 8
SMALL_RESULT_BYTES = 1 << 20

_SCHEMA = "source int, number int, content binary"


@dataclass(frozen=True)
class SparseRows:
    """A row-sparse array, such as a shard's update: ``values`` at the distinct indices ``rows``, zero elsewhere."""

    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def total(cls, parts: Sequence[SparseRows]) -> SparseRows:
        """Sum ``parts`` in order, merging their row indices once and without sorting."""
        row_mask = np.zeros(max(part.rows.max(initial=-1) for part in parts) + 1, bool)
        for part in parts:
            row_mask[part.rows] = True
        rows = np.flatnonzero(row_mask)
        row_to_position = row_mask.cumsum() - 1
        values = np.zeros(
            (len(rows), *parts[0].values.shape[1:]), parts[0].values.dtype
        )
        for part in parts:
            positions = row_to_position[part.rows]
            values[positions] = values.take(positions, axis=0) + part.values
        return cls(rows, values)

    def __add__(self, other: SparseRows) -> SparseRows:
        return self.total([self, other])

    def dense(self, n_rows: int) -> np.ndarray:
        """Convert to a dense array with ``n_rows`` rows."""
        result = np.zeros((n_rows, *self.values.shape[1:]), self.values.dtype)
        result[self.rows] = self.values
        return result


Arrays = Sequence[np.ndarray | SparseRows]
# A block's (source, number) key and the arrays computed from that block.
BlockResult = tuple[tuple[int, int], Arrays]


@dataclass(frozen=True)
class Examples:
    """Examples stored as NumPy arrays. Row ``i`` of the indicator matrix has ``shares[i]`` at ``slots[i]``."""

    numbers: np.ndarray
    slots: np.ndarray
    shares: np.ndarray
    labels: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.Table | pa.RecordBatch) -> Examples:
        """Convert original or oversampled examples from Arrow. Null labels are filled with 0."""
        slots = to_matrix(rows["slots"])
        shares = np.ones(slots.shape)
        if "neighbor_slots" in rows.column_names:
            is_synthetic = to_vector(rows["u"].is_valid())
            neighbors = slots.copy()
            neighbors[is_synthetic] = to_matrix(
                rows["neighbor_slots"].drop_null()
            ).reshape(neighbors[is_synthetic].shape)
            neighbor_shares = to_vector(rows["u"].fill_null(0.0))[:, None] * (
                neighbors != slots
            )
            slots = np.hstack([slots, neighbors])
            shares = np.hstack([1 - neighbor_shares, neighbor_shares])
        numeric_features = downcast_if_safe(to_matrix(rows["numbers"]))
        labels = to_vector(rows["label"].fill_null(0)).astype(np.float32)
        return cls(numeric_features, slots, shares.astype(np.float32), labels)

    def __len__(self) -> int:
        return len(self.labels)

    def __getitem__(self, rows: np.ndarray | slice) -> Examples:
        return Examples(
            self.numbers[rows], self.slots[rows], self.shares[rows], self.labels[rows]
        )

    def chunks(self, size: int) -> Iterator[Examples]:
        """Iterate over consecutive batches of at most ``size`` examples."""
        return (self[start : start + size] for start in range(0, len(self), size))


class BlockPassRunner:
    """Runs passes over ``entries``, an RDD of blocks keyed by ``(source, number)``.

    ``n_blocks`` is the largest block count of any source. Training takes thousands of passes, so they run as RDD
    jobs, as in MLlib: query planning would take as long as execution.
    """

    entries: RDD
    n_blocks: int

    @property
    def are_few(self) -> bool:
        """Whether there are so few blocks that collecting each one's result is cheaper than a shuffle."""
        return self.n_blocks <= FEW_BLOCKS

    def totals(
        self,
        map_fn: Callable[[Any, Any, int], Arrays],
        requests: Sequence,
        result_bytes: int = 0,
        exact: bool = False,
    ) -> list[Arrays | None]:
        """Sum ``map_fn(block, requests[source], number)`` over the blocks of each source.

        Large requests are broadcast. Result size is estimated as the larger of the serialized requests and
        ``result_bytes``. Results are tree-reduced in block order, so the sum doesn't depend on task completion
        order. Set ``exact`` if the sums are exact in any order, to combine results map-side first.
        """
        payloads = [
            pickle.dumps(request, pickle.HIGHEST_PROTOCOL) for request in requests
        ]
        payload_bytes = sum(map(len, payloads))
        require_broadcastable(payload_bytes)
        broadcast = (
            self.entries.context.broadcast(payloads)
            if payload_bytes > MAX_INLINE_BYTES
            else None
        )
        inline_payloads = None if broadcast else payloads

        def map_block(entry: tuple[tuple[int, int], Any]) -> BlockResult:
            (source, number), block = entry
            return (source, number), map_fn(
                block,
                pickle.loads((inline_payloads or broadcast.value)[source]),
                number,
            )

        results, n_partials, size = (
            self.entries.map(map_block),
            self.n_blocks,
            max(result_bytes, payload_bytes),
        )
        if exact:
            results = results.mapPartitions(_sum_by_source)
        fan_in = max(2, min(MAX_SUMMANDS, MAX_SUMMAND_BYTES // size))
        while n_partials > (
            fan_in if self.are_few or n_partials * size <= SMALL_RESULT_BYTES else 1
        ):
            n_partials = math.ceil(n_partials / fan_in)
            keyed = results.keyBy(partial(_reduce_group_key, fan_in))
            shuffled = keyed.partitionBy(
                n_partials * len(requests),
                lambda key, n=n_partials: key[0] * n + key[1],
            )
            results = shuffled.mapPartitions(_sum_by_group)
        by_source = [[] for _ in requests]
        for key, arrays in (
            _collect_and_clean_shuffle(results)
            if n_partials < self.n_blocks
            else results.collect()
        ):
            by_source[key[0]].append((key, arrays))
        if broadcast:
            broadcast.destroy()
        return [
            _add(source_results) if source_results else None
            for source_results in by_source
        ]

    def exchange(
        self,
        map_fn: Callable[[Iterator[tuple[Any, int]]], Iterable[tuple[int, Any]]],
        reduce_fn: Callable[[Iterator], Any],
        n_groups: int,
    ) -> list:
        """Shuffle values by group, apply ``reduce_fn`` on the executors, and collect one result per non-empty group.

        Each task calls ``map_fn`` on its ``(block, number)`` pairs to produce ``(group, value)`` pairs.
        """

        def reduce_groups(pairs: Iterator[tuple[int, Any]]) -> list:
            freeze_imports()
            return [
                reduce_fn(value for _, value in group)
                for _, group in groupby(pairs, operator.itemgetter(0))
            ]

        mapped = self.entries.mapPartitions(
            lambda entries: map_fn((block, key[1]) for key, block in entries)
        )
        return _collect_and_clean_shuffle(
            mapped.partitionBy(n_groups, int).mapPartitions(reduce_groups)
        )

    def revise(self, update_fn: Callable[[Any], Any]) -> UpdatedBlocks:
        """Lazily apply ``update_fn`` to each block. The next pass computes and caches the results."""
        return UpdatedBlocks(
            self.entries.mapValues(update_fn).persist(StorageLevel.MEMORY_AND_DISK),
            self.n_blocks,
        )


@dataclass(frozen=True)
class Blocks(BlockPassRunner):
    """A DataFrame with one pickled block per row. The ``source`` column identifies each block's input table.

    Use it as a context manager to cache the blocks.
    """

    frame: DataFrame
    n_blocks: int

    @classmethod
    def pack(
        cls, tables: Sequence[DataFrame], build_fn: Callable[[pa.Table], Any]
    ) -> Blocks:
        """Build one block per partition of the materialized ``tables``. The caller must bound the partition size."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if non_empty_batches := [batch for batch in batches if batch.num_rows]:
                rows = pa.Table.from_batches(non_empty_batches)
                yield _serialize_block(
                    rows["source"][0].as_py(), rows["number"][0].as_py(), build_fn(rows)
                )

        def pack_table(source: int) -> DataFrame:
            keyed_df = tables[source].withColumns(
                {"source": lit(source), "number": spark_partition_id()}
            )
            return keyed_df.mapInArrow(pack_partition, _SCHEMA)

        spark = tables[0].sparkSession
        ship_package(spark)
        packed_df = reduce(DataFrame.union, map(pack_table, range(len(tables))))
        partition_counts = [table.rdd.getNumPartitions() for table in tables]
        n_cores = spark.sparkContext.defaultParallelism
        tasks_per_core = (
            math.ceil(sum(partition_counts) / MAX_BLOCKS_PER_TASK / n_cores) or 1
        )
        return cls(packed_df.coalesce(tasks_per_core * n_cores), max(partition_counts))

    @property
    def entries(self) -> RDD:
        return self.frame.rdd.map(_deserialize_block)

    def __enter__(self) -> Blocks:
        self.frame.persist()
        return self

    def __exit__(self, *_exc_info) -> None:
        self.frame.unpersist()

    def flat_map(
        self, map_fn: Callable[[Any, int, int], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``map_fn(block, source, number)`` to each block and flatten the output into a DataFrame."""

        def map_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for source, number, content in zip(*batch.columns):
                yield from map_fn(
                    pickle.loads(content.as_buffer()), source.as_py(), number.as_py()
                )

        return flat_map_batches(self.frame, map_batch, schema)

    def map(self, map_fn: Callable[[Any, int, int], Any]) -> Blocks:
        """Transform each block with ``map_fn(block, source, number)``."""
        mapped_df = self.flat_map(
            lambda block, *key: [_serialize_block(*key, map_fn(block, *key))], _SCHEMA
        )
        return replace(self, frame=mapped_df)


@dataclass(frozen=True)
class UpdatedBlocks(BlockPassRunner):
    """Updated blocks that stay cached until the context manager exits."""

    entries: RDD
    n_blocks: int

    def __enter__(self) -> UpdatedBlocks:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.entries.unpersist()


def _deserialize_block(row: Row) -> tuple[tuple[int, int], Any]:
    freeze_imports()
    return (row.source, row.number), pickle.loads(row.content)


def _collect_and_clean_shuffle(rdd: RDD) -> list:
    """Collect ``rdd`` and delete its shuffle files.

    Otherwise, thousands of passes would fill the disk before garbage collection removes the files.
    """
    collected = rdd.collect()
    rdd.cleanShuffleDependencies()
    return collected


def _serialize_block(source: int, number: int, block: Any) -> pa.RecordBatch:
    key_columns = [pa.array([value], pa.int32()) for value in (source, number)]
    content = pa.array([pickle.dumps(block, pickle.HIGHEST_PROTOCOL)], pa.binary())
    return pa.record_batch(
        [*key_columns, content], names=["source", "number", "content"]
    )


def _reduce_group_key(size: int, answer: BlockResult) -> tuple[int, int]:
    (source, number), _ = answer
    return source, number // size


def _sum_by_group(
    members: Iterator[tuple[tuple[int, int], BlockResult]],
) -> list[BlockResult]:
    freeze_imports()
    return [
        (key, _add(result for _, result in group))
        for key, group in groupby(members, operator.itemgetter(0))
    ]


def _sum_by_source(answers: Iterator[BlockResult]) -> Iterator[BlockResult]:
    for _, group in groupby(answers, lambda answer: answer[0][0]):
        yield reduce(lambda acc, result: (acc[0], _add([acc, result])), group)


def _add(answers: Iterable[BlockResult]) -> Arrays:
    sorted_arrays = (
        arrays for _, arrays in sorted(answers, key=operator.itemgetter(0))
    )
    return [
        (
            SparseRows.total(parts)
            if isinstance(parts[0], SparseRows) and len(parts) > 1
            else reduce(operator.add, parts)
        )
        for parts in zip(*sorted_arrays)
    ]
