"""L-BFGS for linear models with very many one-hot features, keeping vectors on the executors (after Chen et al., 2014).

Starting from zero, every L-BFGS vector is a linear combination of past gradients. The executors store those
gradients, partitioned into slices by slot range. The driver needs only their inner products and each vector's
coefficients.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from auditcast.models.base import TrainingData
from auditcast.models.blocks import Blocks, Examples
from auditcast.operators.batches import flat_map_batches, freeze_imports, from_matrix
from auditcast.operators.oversampling import COPIES_PER_RUN
from auditcast.runtime import materialize

WEIGHTS_PER_SLICE = 1 << 18
ROWS_PER_SHARD = 1 << 19
ROWS_PER_BATCH = 1 << 13
MIN_SLICES = 4
MIN_SHARDS = 12

# Maps examples and their slot weights, shaped (slots, fits), to a few rows of totals and the gradient of the loss
# with respect to those weights.
Derivatives = Callable[[Examples, np.ndarray], list[np.ndarray]]
# Maps the same inputs to margins, shaped (rows, fits).
Margins = Callable[[Examples, np.ndarray], np.ndarray]


@dataclass
class _GradientBasis:
    products: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))


@dataclass(frozen=True)
class GradientCombination:
    """A vector with a few explicit entries in ``head``.

    The remaining entries are a linear combination of the stored gradients, with coefficients ``shares``.
    """

    head: np.ndarray
    shares: np.ndarray = field(default_factory=lambda: np.empty(0))
    span: _GradientBasis = field(default_factory=_GradientBasis)

    # Make NumPy scalars defer multiplication to this class's __rmul__.
    __array_ufunc__ = None

    def next_gradient(
        self, head: np.ndarray, inner_products: np.ndarray
    ) -> GradientCombination:
        """Add the latest stored gradient to the basis and return it.

        ``inner_products`` holds its inner products with all earlier gradients and with itself.
        """
        self.span.products = np.pad(self.span.products, (0, 1))
        self.span.products[-1] = self.span.products[:, -1] = inner_products
        return GradientCombination(
            head, np.append(np.zeros(len(inner_products) - 1), 1), self.span
        )

    def copy(self) -> GradientCombination:
        return self

    def dot(self, other: GradientCombination) -> float:
        return (
            self.head @ other.head
            + self._padded() @ self.span.products @ other._padded()
        )

    def __add__(self, other: GradientCombination) -> GradientCombination:
        return GradientCombination(
            self.head + other.head, self._padded() + other._padded(), self.span
        )

    def __mul__(self, factor: float) -> GradientCombination:
        return GradientCombination(self.head * factor, self.shares * factor, self.span)

    def __neg__(self) -> GradientCombination:
        return self * -1

    def __sub__(self, other: GradientCombination) -> GradientCombination:
        return self + -other

    def __truediv__(self, divisor: float) -> GradientCombination:
        return self * (1 / divisor)

    __matmul__, __rmul__ = dot, __mul__

    def _padded(self) -> np.ndarray:
        return np.concatenate(
            [self.shares, np.zeros(len(self.span.products) - len(self.shares))]
        )


class SlotWeights(NamedTuple):
    """One fit's weights for all slots, expressed as a linear combination of its gradients.

    ``shares`` holds the coefficients, the result is scaled for ``curvature``, and ``c`` weights the loss.
    """

    fit_no: int
    shares: np.ndarray
    curvature: float
    c: float

    def scale(self, variances: np.ndarray) -> np.ndarray:
        """Return the scale factors that convert solver coordinates to weights."""
        return (1 / (1 + self.curvature * variances)) ** 0.5


class SlicedGradients:
    """Distributed slot-weight gradients for several fits on one split. ``variances`` returns each slot's variance.

    Slices and shards are each partitioned by their index, so a union co-locates the records of a slice or shard.
    Run passes inside a ``with`` statement, which caches the shards. A fit may skip any pass.
    """

    def __init__(
        self, data: TrainingData, variances: Callable[[], np.ndarray], n_fits: int
    ):
        n_slices = max(math.ceil(data.n_slots * n_fits / WEIGHTS_PER_SLICE), MIN_SLICES)
        n_shards = max(math.ceil(data.n_rows / ROWS_PER_SHARD), MIN_SHARDS)
        # A row's synthetic copies share its slots, so co-locating runs of them means fewer weights to shuffle.
        sharded_df = data.train.repartition(
            n_shards, "row_id", floor(col("copy_no") / COPIES_PER_RUN)
        )
        rows = materialize(sharded_df.sortWithinPartitions("row_id", "copy_no"))
        self._layout = _SliceLayout(
            np.arange(n_slices + 1) * data.n_slots // n_slices, variances
        )
        self._union = rows.sparkSession.sparkContext.union
        self._passes = []
        self._shards, self._orders = self._shards_and_orders(rows)

    def __enter__(self) -> SlicedGradients:
        self._shards.persist(StorageLevel.MEMORY_AND_DISK)
        self._orders.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_exc_info) -> None:
        self._shards.unpersist()
        self._orders.unpersist()

    def extend(
        self, points: list[SlotWeights], derivatives_fn: Derivatives
    ) -> list[tuple]:
        """Compute and store the penalised gradients at ``points``, one per fit, in a single pass over all rows.

        Returns, per point: the totals from ``derivatives_fn``, the squared norm of the slot weights, and the new
        gradient's inner products with all earlier gradients of the same fit and with itself.
        """
        layout = self._layout
        fit_nos = [point.fit_no for point in points]
        shards_with_weights = self._supplied(points, self._shards, self._orders)
        partial_gradients = shards_with_weights.mapPartitions(
            partial(layout.differentiate, derivatives_fn)
        )
        by_slice = partial_gradients.partitionBy(len(layout.borders) - 1, int)
        gradients = by_slice.mapPartitionsWithIndex(
            partial(layout.add, points), preservesPartitioning=True
        )
        gradients.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        summaries = (
            self._union([gradients, *self._gradients(points)])
            .mapPartitions(_summarize_gradients)
            .collect()
        )
        self._passes.append((set(fit_nos), gradients.unpersist()))
        by_slice.cleanShuffleDependencies()
        return [
            tuple(map(sum, zip(*(summary[fit_no] for summary in summaries))))
            for fit_no in fit_nos
        ]

    def weights(self, points: list[SlotWeights]) -> np.ndarray:
        """Collect the weights at ``points`` to the driver, shaped (slots, points)."""
        layout = self._layout
        history = self._union(self._gradients(points))
        slices = history.mapPartitionsWithIndex(
            lambda slice_no, entries: [layout.weights(points, slice_no, entries)]
        )
        return np.vstack(slices.collect())

    def margins(
        self, points: list[SlotWeights], examples: DataFrame, margins_fn: Margins
    ) -> DataFrame:
        """Return ``label, score`` for sharded ``examples``, with one margin per point, without collecting weights."""

        def score_partition(entries: Iterator) -> Iterator[tuple[bytes]]:
            for _, (_, shard) in entries:
                weights = np.vstack(
                    [
                        part
                        for _, (_, part, _) in sorted(
                            entries, key=lambda entry: entry[1][0]
                        )
                    ]
                )
                for chunk in shard.chunks(ROWS_PER_BATCH):
                    scored = {
                        "label": chunk.labels.astype(np.int32),
                        "score": from_matrix(margins_fn(chunk, weights)),
                    }
                    yield (pickle.dumps(pa.record_batch(scored)),)

        def deserialize_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            return map(pickle.loads, batch["content"].to_pylist())

        batches = self._supplied(
            points, *self._shards_and_orders(examples)
        ).mapPartitions(score_partition)
        serialized_df = examples.sparkSession.createDataFrame(batches, "content binary")
        return flat_map_batches(
            serialized_df, deserialize_batches, "label int, score array<double>"
        )

    def _shards_and_orders(self, rows: DataFrame) -> tuple[RDD, RDD]:
        blocks = Blocks.pack([rows], _reindex_slots)
        layout = self._layout
        shards = blocks.entries.map(lambda entry: (entry[0][1], entry[1])).partitionBy(
            max(blocks.n_blocks, 1), int
        )
        return shards, shards.flatMap(layout.orders).partitionBy(
            len(layout.borders) - 1, int
        ).mapValues(_SlotIndex._make)

    def _supplied(self, points: list[SlotWeights], shards: RDD, requests: RDD) -> RDD:
        """Return an RDD whose partitions each hold a shard followed by the weights it requested from every slice."""
        history = self._gradients(points)
        weights = self._union([*history, requests]).mapPartitionsWithIndex(
            partial(self._layout.serve, points, len(history))
        )
        return self._union(
            [shards, weights.partitionBy(shards.getNumPartitions(), int)]
        )

    def _gradients(self, points: list[SlotWeights]) -> list[RDD]:
        """Return the gradient RDD of every pass that included any of the fits in ``points``."""
        return [
            rdd
            for fit_nos, rdd in self._passes
            if any(point.fit_no in fit_nos for point in points)
        ]


class _SlotIndex(NamedTuple):
    """The offsets, within a slice, of the slots that occur in a shard."""

    shard_no: int
    places: np.ndarray


class _SliceGradients(NamedTuple):
    """One slice's gradients from one pass, keyed by fit, and its contribution to the totals and squared norms."""

    by_fit: dict[int, np.ndarray]
    totals: np.ndarray | int
    squared_norms: np.ndarray


@dataclass(frozen=True)
class _SliceLayout:
    """The executor-side steps of a pass. Slice ``i`` covers the slots in ``[borders[i], borders[i + 1])``."""

    borders: np.ndarray
    variances: Callable[[], np.ndarray]

    def orders(
        self, entry: tuple[int, tuple[np.ndarray, Examples]]
    ) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
        shard_no, (slots, _) = entry
        for slice_no, (start, end) in enumerate(
            pairwise(np.searchsorted(slots, self.borders))
        ):
            yield slice_no, (
                shard_no,
                (slots[start:end] - self.borders[slice_no]).astype(np.int32),
            )

    def weights(
        self, points: list[SlotWeights], slice_no: int, entries: Iterator
    ) -> np.ndarray:
        """Compute one slice of the weights, shaped (slots, points), from the stored gradients in ``entries``."""
        variances = self._variances(slice_no)
        sums = np.zeros((len(points), len(variances)))
        coef_iters = [iter(point.shares) for point in points]
        for _, gradients in entries:
            for total, point, coef_iter in zip(sums, points, coef_iters):
                if point.fit_no in gradients.by_fit and (coef := next(coef_iter, 0)):
                    total += coef * gradients.by_fit[point.fit_no]
        return np.column_stack(
            [total * point.scale(variances) for total, point in zip(sums, points)]
        )

    def serve(
        self, points: list[SlotWeights], n_passes: int, slice_no: int, entries: Iterator
    ) -> Iterator[tuple]:
        """Send each shard the weights of its slots. One shard also forwards the full slice for the penalty term."""
        freeze_imports()
        weights = self.weights(points, slice_no, islice(entries, n_passes))
        requests = sorted(
            (request for _, request in entries), key=operator.itemgetter(0)
        )
        for i, (shard_no, offsets) in enumerate(requests):
            yield shard_no, (
                slice_no,
                weights[offsets],
                weights if i == slice_no % len(requests) else None,
            )

    def differentiate(
        self, derivatives_fn: Derivatives, entries: Iterator
    ) -> Iterator[tuple[int, tuple]]:
        """Yield a shard's partial gradients for each slice. ``entries`` holds the shard followed by its weights."""
        freeze_imports()
        for shard in entries:
            _, weights, full_slices = zip(
                *sorted(
                    (response for _, response in entries), key=operator.itemgetter(0)
                )
            )
            totals, slot_gradients = derivatives_fn(shard[1][1], np.vstack(weights))
            partial_gradients = np.split(
                slot_gradients, np.cumsum([len(part) for part in weights])[:-1]
            )
            for slice_no, request in self.orders(shard):
                yield slice_no, (
                    *request,
                    partial_gradients[slice_no],
                    0 if slice_no else totals,
                    full_slices[slice_no],
                )

    def add(
        self, points: list[SlotWeights], slice_no: int, entries: Iterator
    ) -> list[tuple[int, _SliceGradients]]:
        """Sum a slice's partial gradients in shard order, so the result doesn't depend on task completion order."""
        variances = self._variances(slice_no)
        loss_gradients, totals, weights = (
            np.zeros((len(variances), len(points))),
            0,
            None,
        )
        for _, (_, offsets, shard_gradients, shard_totals, full_slice) in sorted(
            entries, key=lambda entry: entry[1][0]
        ):
            loss_gradients[offsets] += shard_gradients
            totals, weights = totals + shard_totals, (
                weights if full_slice is None else full_slice
            )
        by_fit = {
            point.fit_no: (point.c * loss_gradient + penalty_gradient)
            * point.scale(variances)
            for point, loss_gradient, penalty_gradient in zip(
                points, loss_gradients.T, weights.T
            )
        }
        return [
            (slice_no, _SliceGradients(by_fit, totals, (weights * weights).sum(axis=0)))
        ]

    def _variances(self, slice_no: int) -> np.ndarray:
        return self.variances()[self.borders[slice_no] : self.borders[slice_no + 1]]


def _reindex_slots(rows: pa.Table) -> tuple[np.ndarray, Examples]:
    """Return the distinct slots in ``rows``, and the examples with their slots remapped to indices into that array."""
    examples = Examples.from_arrow(rows)
    slots, local_indices = np.unique(examples.slots, return_inverse=True)
    return slots, replace(
        examples, slots=local_indices.reshape(examples.slots.shape).astype(np.int32)
    )


def _summarize_gradients(
    entries: Iterator[tuple[int, _SliceGradients]],
) -> list[dict[int, tuple]]:
    """Return one slice's contribution to each fit's totals, squared norm and inner products.

    ``entries`` holds the slice's latest gradients followed by the earlier ones.
    """
    _, latest = next(entries)
    inner_products = {fit_no: [] for fit_no in latest.by_fit}
    for other in chain((earlier for _, earlier in entries), [latest]):
        for fit_no in inner_products.keys() & other.by_fit.keys():
            inner_products[fit_no].append(latest.by_fit[fit_no] @ other.by_fit[fit_no])
    totals = latest.totals.T if np.ndim(latest.totals) else repeat(0)
    return [
        dict(
            zip(
                inner_products,
                zip(
                    totals, latest.squared_norms, map(np.array, inner_products.values())
                ),
            )
        )
    ]
