"""Feature binning, and aggregation of examples into cells (row counts per combination of bins and label)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from auditcast.functions.draws import random_uniform
from auditcast.models.base import TrainingData, materialize_shards
from auditcast.operators.batches import flat_map_batches, from_matrix, to_matrix
from auditcast.operators.ordering import with_exclusive_prefix_sums
from auditcast.runtime import materialize, create_small_df


class Binning:
    """Assigns global indices to the bins of all features, so that a split is identified by a single bin index.

    A row goes right at split ``b`` if its bin for feature ``feature_of[b]`` is in ``[b, top_of[b]]``. For a numeric
    feature, that is every bin from ``b`` up. A key's one-hot indicators are treated as one feature with a bin per
    slot, and the range is just ``b``. Each key therefore costs one histogram entry per row, whatever its cardinality.
    """

    def __init__(self, edges: list[np.ndarray], slots_per_key: tuple[int, ...] = ()):
        self.edges = edges
        sizes = [len(cuts) + 1 for cuts in edges] + list(slots_per_key)
        self.n_features = len(sizes)
        self.n_bins = sum(sizes)
        self.starts = np.cumsum([0, *sizes])
        self.feature_of = np.repeat(np.arange(len(sizes)), sizes)
        self.is_indicator = self.feature_of >= len(edges)
        self.has_indicators = bool(slots_per_key)
        self.top_of = np.where(
            self.is_indicator,
            np.arange(self.n_bins),
            self.starts[self.feature_of + 1] - 1,
        )

    @classmethod
    def fit(cls, data: TrainingData, max_bins: int) -> Binning:
        """Place bin edges at the exact quantiles of all training rows, so they don't depend on partitioning."""
        ranked_df = _rank_feature_values(data)
        # The first of the quantiles 1 / max_bins, 2 / max_bins, ... that is at or above the value.
        quantile_no = greatest(ceil(col("rank") * max_bins / data.n_rows), lit(1))
        quantiles_df = ranked_df.filter(
            quantile_no * data.n_rows < (col("rank") + col("count")) * max_bins
        )
        edges_df = quantiles_df.groupBy("feature").agg(collect_list("value"))
        return cls(
            [np.unique(cuts) for _, cuts in sorted(edges_df.collect())],
            data.features.slots_per_key,
        )

    @classmethod
    def fit_midpoints(cls, data: TrainingData, max_bins: int) -> Binning:
        """Place bin edges at the midpoint of the two training values nearest to each quantile.

        If that gap already has an edge, the next gap is used. A feature with at most ``max_bins`` distinct values
        gets an edge in every gap.
        """
        ranked_df = materialize(_rank_feature_values(data, place=lit(1)))
        quantile_nos = np.arange(1, max_bins)
        # The number of quantiles below the value's mid-rank.
        bucket = (
            ceil((2 * col("rank") + col("count")) * max_bins / (2 * data.n_rows)) - 1
        )
        ranges = (
            ranked_df.groupBy("feature", bucket)
            .agg(F.min("place"), F.max("place"))
            .collect()
        )
        gaps = []
        for feature, feature_ranges in groupby(sorted(ranges), lambda row: row[0]):
            _, buckets, min_pos, max_pos = np.array(list(feature_ranges)).T
            nearest = np.append(min_pos, max_pos[-1] + 1)[
                np.searchsorted(buckets, quantile_nos)
            ]
            offsets = (
                np.maximum.accumulate(np.maximum(nearest - quantile_nos, 0))
                if max_pos[-1] >= max_bins
                else 0
            )
            gap_ends = [
                end for end in (quantile_nos + offsets).tolist() if end <= max_pos[-1]
            ]
            gaps += [(feature, end, pos) for end in gap_ends for pos in (end - 1, end)]
        gaps_df = broadcast(
            create_small_df(
                ranked_df.sparkSession, gaps, "feature int, gap bigint, place bigint"
            )
        )
        midpoints = (
            ranked_df.join(gaps_df, ["feature", "place"])
            .groupBy("feature", "gap")
            .avg("value")
            .collect()
        )
        edges = [
            np.unique([edge for feature, _, edge in midpoints if feature == i])
            for i in range(data.n_numbers)
        ]
        return cls(edges, data.features.slots_per_key)

    def bins(self, examples: pa.RecordBatch) -> np.ndarray:
        """Return the examples' bin indices, shaped (features, rows)."""
        numeric = to_matrix(examples["numbers"]).T
        numeric_bins = [
            start + np.searchsorted(cuts, x)
            for start, cuts, x in zip(self.starts, self.edges, numeric)
        ]
        indicator_bins = to_matrix(examples["slots"]).T + self.starts[len(self.edges)]
        return np.vstack([*numeric_bins, indicator_bins]).astype(np.int32, order="C")

    def goes_right(self, bins: np.ndarray, split: np.ndarray | int) -> np.ndarray:
        """Return a mask of the rows that go to the right child, given their ``bins`` for the split feature."""
        return (
            (bins >= split) & (bins <= self.top_of[split])
            if self.has_indicators
            else bins >= split
        )

    def cells(self, examples: DataFrame) -> DataFrame:
        """Bin the examples and count them per cell, returning ``bins, label, weight``."""

        def bin_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"bins": from_matrix(self.bins(batch).T), "label": batch["label"]}
            )

        if "u" in examples.columns:
            # Indicators are thresholded at 0.5, so a synthetic row takes the keys of its nearer parent.
            nearest_slots = when(col("u") > 0.5, col("neighbor_slots")).otherwise(
                col("slots")
            )
            examples = examples.withColumn("slots", nearest_slots)
        binned_df = flat_map_batches(
            examples.select("numbers", "slots", "label"),
            bin_batch,
            "bins array<int>, label int",
        )
        return binned_df.groupBy("bins", "label").agg(count("*").alias("weight"))


@dataclass(frozen=True)
class BinnedTable:
    """Materialized cells and the binning that produced them."""

    binning: Binning
    cells: DataFrame


def training_cells(data: TrainingData, max_bins: int) -> BinnedTable:
    """Build a view of the training examples aggregated into cells."""
    binning = data.view(Binning.fit, max_bins)
    return BinnedTable(
        binning,
        materialize_shards(binning.cells(data.train), data.n_rows, "bins", "label"),
    )


def sampled_cells(data: TrainingData, max_bins: int, n_rows: int) -> DataFrame:
    """Build a single-row view whose ``cells`` array aggregates a random sample of up to ``n_rows`` training rows."""
    sample_key = random_uniform(0, "sample", "copy_no", "row_id")
    sample_df = (
        data.train.filter(sample_key < 2 * n_rows / data.n_rows)
        .orderBy(sample_key)
        .limit(n_rows)
    )
    cells_df = data.view(Binning.fit, max_bins).cells(sample_df)
    return materialize(
        cells_df.agg(collect_list(struct(*cells_df.columns)).alias("cells"))
    )


def held_out_cells(data: TrainingData, max_bins: int) -> DataFrame:
    """Build a view of the held-out examples aggregated into cells, using the training bins."""
    return materialize(data.view(Binning.fit, max_bins).cells(data.held_out))


def _rank_feature_values(data: TrainingData, **extra_sums: Column) -> DataFrame:
    """Return each ``feature``'s distinct values with their ``count`` and ``rank`` (the number of rows below them).

    Each entry in ``extra_sums`` adds another exclusive prefix sum column.
    """
    values_df = data.train.select(posexplode("numbers").alias("feature", "value"))
    counts_df = values_df.groupBy("feature", "value").count()
    return with_exclusive_prefix_sums(
        counts_df, ["feature"], ["value"], {"rank": col("count"), **extra_sums}
    )
