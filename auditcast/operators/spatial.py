"""Spatial partitioning for the neighbour join: assigns candidates to cells and finds the cells each query must probe.

Cells are the leaves of a k-d tree built on a sample of the candidates. The k-th nearest *sampled* candidate also
bounds a query's true k-th neighbour distance, which gives its search radius. The collected sample is capped in
size. If it is too small to define enough cells, executors subdivide each cell using a per-cell sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from auditcast.functions.draws import random_uniform
from auditcast.operators.batches import flat_map_batches, to_matrix, to_vector
from auditcast.operators.joins import cogroup_by_cell
from auditcast.operators.kdtree import KdTree
from auditcast.runtime import stage

SAMPLE_COORDINATES = 1 << 22
SAMPLES_PER_CELL = 512
MIN_SAMPLES_PER_CELL = 16
OVERSIZED_CELL_SAMPLES = 3

Rows = pa.Table | pa.RecordBatch


@dataclass(frozen=True)
class SearchSpace:
    """The candidate space to partition into about ``n_cells`` cells. The first ``n_exact`` axes are group keys."""

    n_donors: int
    n_axes: int
    n_exact: int
    n_cells: float
    k: int

    def divide(
        self, queries: DataFrame, candidates: DataFrame, radius_factor: float
    ) -> tuple[DataFrame, DataFrame]:
        """Return the staged probes and the candidates with their assigned ``cell``.

        There is one probe per query and ``cell`` to search, with the squared search radius in ``reach``.
        """
        sample_size = min(
            self.n_cells * SAMPLES_PER_CELL, SAMPLE_COORDINATES / self.n_axes
        )
        samples_per_cell = round(sample_size / self.n_cells)
        sample = (
            self._sample(candidates, sample_size)
            .select("point", xxhash64("point").alias("spot"))
            .toArrow()
        )
        partitioner = _CellPartitioner(
            sample, max(samples_per_cell, MIN_SAMPLES_PER_CELL), self
        )
        partitioner_bc = queries.sparkSession.sparkContext.broadcast(partitioner)

        queries = queries.withColumns(
            {"cell": lit(0).cast("bigint"), "reach": lit(np.inf)}
        )
        probes = stage(
            flat_map_batches(
                queries,
                lambda rows: [partitioner_bc.value.visits(rows, radius_factor)],
                queries.schema,
            )
        )
        is_dense_sample = samples_per_cell >= MIN_SAMPLES_PER_CELL
        candidates = (
            self._thin_crowds(candidates, to_vector(sample["spot"]))
            if is_dense_sample
            else self._thin(candidates)
        )
        candidates = candidates.withColumn("cell", lit(0).cast("bigint"))
        cell_candidates = flat_map_batches(
            candidates,
            lambda rows: [partitioner_bc.value.settle(rows)],
            candidates.schema,
        )
        return (
            (probes, cell_candidates)
            if is_dense_sample
            else self._divide_again(probes, stage(cell_candidates), partitioner.n_cells)
        )

    def _divide_again(
        self, probes: DataFrame, candidates: DataFrame, n_coarse: int
    ) -> tuple[DataFrame, DataFrame]:
        """Subdivide each coarse cell. All tasks derive the same subcells, as they don't depend on sample order."""
        samples = stage(
            self._sample(candidates, self.n_cells * MIN_SAMPLES_PER_CELL).select(
                "cell", "point"
            )
        )

        def assign_probes(rows: pa.Table, sample: pa.Table) -> pa.Table:
            return _CellPartitioner(sample, MIN_SAMPLES_PER_CELL, self).visits(rows)

        def assign_candidates(rows: pa.Table, sample: pa.Table) -> pa.Table:
            return _CellPartitioner(sample, MIN_SAMPLES_PER_CELL, self).settle(rows)

        return (
            stage(
                cogroup_by_cell(probes, samples, assign_probes, probes.schema, n_coarse)
            ),
            cogroup_by_cell(
                candidates,
                samples,
                assign_candidates,
                candidates.schema,
                n_coarse,
                visitor_id="neighbor_id",
            ),
        )

    def _sample(self, candidates: DataFrame, size: float) -> DataFrame:
        return candidates.filter(
            random_uniform(0, "cells", "point", "neighbor_id") < size / self.n_donors
        )

    def _thin(self, df: DataFrame) -> DataFrame:
        """Keep at most ``k`` candidates per distinct point.

        Duplicate points can't be split across cells, but only their ``k`` smallest ids can ever be selected. Spark
        prunes the others map-side.
        """
        row_number = F.row_number().over(
            Window.partitionBy(xxhash64("point"), "point").orderBy("neighbor_id")
        )
        return (
            df.withColumn("_place", row_number)
            .filter(col("_place") <= self.k)
            .drop("_place")
        )

    def _thin_crowds(self, df: DataFrame, sampled_hashes: np.ndarray) -> DataFrame:
        """Prune only the hot keys (points that recur in a dense sample), to avoid shuffling the other candidates."""
        hashes, counts = np.unique(sampled_hashes, return_counts=True)
        hot_key_table = pa.table({"_spot": hashes[counts >= OVERSIZED_CELL_SAMPLES]})
        if not hot_key_table.num_rows:
            return df
        hot_keys = broadcast(df.sparkSession.createDataFrame(hot_key_table))
        join_cond = xxhash64("point") == col("_spot")
        return df.join(hot_keys, join_cond, "left_anti").union(
            self._thin(df.join(hot_keys, join_cond, "left_semi"))
        )


class _CellPartitioner:
    """Partitions one cell, initially the whole space, using a sample of its candidates."""

    def __init__(self, sample: pa.Table, samples_per_cell: int, space: SearchSpace):
        self.n_axes = space.n_axes
        points = self._points(sample)
        self.cells = KdTree(points, space.n_exact, space.k, samples_per_cell)
        self.sampled = KdTree(points, space.n_exact, space.k)
        self.cell_of_sampled = self.cells.leaf_of(points)
        self.n_cells = len(self.cells.left) // 2 + 1

    def settle(self, candidates: Rows) -> Rows:
        """Assign each candidate to the subcell that contains it."""
        return _assign_subcells(
            candidates, self.cells.leaf_of(self._points(candidates))
        )

    def visits(self, queries: Rows, radius_factor: float = 1.0) -> Rows:
        """Tighten each query's search radius and emit one probe per subcell within it."""
        if not queries.num_rows:
            return queries
        points = self._points(queries)
        squared_radius = to_vector(queries["reach"]).copy()
        matched_query, rank, sample_idx, distance = self.sampled.nearest(
            points, squared_radius
        )
        is_kth = rank == self.sampled.k - 1
        squared_radius[matched_query[is_kth]] = distance[is_kth]
        query, subcell = self.cells.leaves_within(
            points, squared_radius * radius_factor**2
        )
        if radius_factor < 1:
            # Also probe the subcells of the sampled neighbours that set the radius, which guarantees k matches.
            query, subcell = np.unique(
                [
                    np.append(query, matched_query),
                    np.append(subcell, self.cell_of_sampled[sample_idx]),
                ],
                axis=1,
            )
        return _assign_subcells(
            _replace_column(queries, "reach", squared_radius).take(query), subcell
        )

    def _points(self, rows: Rows) -> np.ndarray:
        return to_matrix(rows["point"]).reshape(-1, self.n_axes)


def _assign_subcells(rows: Rows, subcell: np.ndarray) -> Rows:
    return _replace_column(rows, "cell", (to_vector(rows["cell"]) << 32) + subcell)


def _replace_column(rows: Rows, name: str, values: np.ndarray) -> Rows:
    return rows.set_column(rows.column_names.index(name), name, pa.array(values))
