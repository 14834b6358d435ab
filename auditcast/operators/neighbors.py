"""A k-nearest-neighbour join that avoids a cross join.

A small candidate table is broadcast, so the queries need no shuffle. A large one is partitioned into the
spatial cells of :mod:`auditcast.operators.spatial`. Each query probes the cells within its search radius, and
the top k matches across those cells are its exact nearest neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, row_number, size, sqrt
from pyspark.sql.types import StructType

from auditcast.operators.batches import (
    extend_schema,
    flat_map_batches,
    to_matrix,
    to_vector,
)
from auditcast.operators.joins import cogroup_by_cell
from auditcast.operators.kdtree import MAX_LEAF_POINTS, KdTree
from auditcast.operators.spatial import SearchSpace
from auditcast.runtime import create_empty_df

# Cell size is measured in coordinates rather than rows, so it bounds memory regardless of dimensionality.
CELL_COORDINATES = 1 << 18

_MATCH_COLUMNS = "neighbor_no int, squared_distance double"


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    join_keys: Sequence[str] = (),
    radius_factor: float = 1.0,
) -> DataFrame:
    """Join each query to its ``k`` nearest candidates by Euclidean distance, or to all if there are fewer.

    Args:
        queries: ``row_id``, a ``point`` array of finite doubles, and any passthrough columns.
        candidates: ``neighbor_id``, ``point``, and any small passthrough columns. Scanned multiple times.
        k: Number of neighbours to find. Ties are broken by the smaller ``neighbor_id``.
        join_keys: Integer columns that must match in both tables. Ids are unique within each key group.
        radius_factor: If below 1, a query skips other cells beyond this fraction of its search radius. This
            reduces shuffling, but may miss a neighbour across a cell boundary.

    Returns:
        The columns of both tables except ``point``, plus a one-based ``neighbor_no`` and ``squared_distance``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    coords = concat(array(*join_keys).cast("array<double>"), "point")
    queries = queries.withColumn("point", coords)
    candidates = candidates.withColumn("point", coords).drop(*join_keys)
    n_candidates, n_axes = candidates.agg(count("*"), F.max(size("point"))).first()
    search = _NeighborSearch(queries, candidates, k, len(join_keys))
    if n_candidates == 0:
        return create_empty_df(queries.sparkSession, search.schema)
    if n_candidates * n_axes <= CELL_COORDINATES:
        index = queries.sparkSession.sparkContext.broadcast(
            search.index(candidates.toArrow())
        )
        return flat_map_batches(
            queries,
            lambda batch: search.answer(batch, *index.value).to_batches(),
            search.schema,
        )

    n_cells = n_candidates * n_axes / CELL_COORDINATES
    space = SearchSpace(n_candidates, n_axes, len(join_keys), n_cells, k)
    probes, cell_candidates = space.divide(queries, candidates, radius_factor)
    return keep_nearest(
        cogroup_by_cell(probes, cell_candidates, search.meet, search.schema, n_cells),
        ["row_id", *join_keys],
        k,
    )


def nearest_neighbors_excluding_self(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    join_keys: Sequence[str] = (),
    radius_factor: float = 1.0,
) -> DataFrame:
    """Run :func:`nearest_neighbors` as a self-join, excluding each row's match with itself."""
    matches = nearest_neighbors(queries, candidates, k + 1, join_keys, radius_factor)
    return keep_nearest(
        matches.filter(col("row_id") != col("neighbor_id")), ["row_id", *join_keys], k
    )


def keep_nearest(matches: DataFrame, query_key: Sequence[str], k: int) -> DataFrame:
    """Rank each query's matches by distance, then id, and keep the top ``k``."""
    distance_window = Window.partitionBy(*query_key).orderBy(
        "squared_distance", "neighbor_id"
    )
    ranked = matches.withColumn("neighbor_no", row_number().over(distance_window))
    return ranked.filter(col("neighbor_no") <= k)


def count_neighbor_votes(
    queries: DataFrame, labeled_df: DataFrame, k: int
) -> DataFrame:
    """Aggregate the ``label`` of each query's ``k`` nearest neighbours. Both tables have ``row_id`` and ``point``.

    Returns the query columns except ``point``, plus ``n_voters``, ``fraud_votes`` and ``radius``, the distance
    to the farthest of these neighbours.
    """
    candidates = labeled_df.select(
        col("row_id").alias("neighbor_id"), "point", col("label").alias("vote")
    )
    return (
        nearest_neighbors(queries, candidates, k)
        .groupBy(*queries.drop("point").columns)
        .agg(
            count("*").alias("n_voters"),
            F.sum("vote").cast("int").alias("fraud_votes"),
            sqrt(F.max("squared_distance")).alias("radius"),
        )
    )


class _NeighborSearch:
    """Finds the nearest neighbours for a batch of queries within one batch of candidates."""

    def __init__(self, queries: DataFrame, candidates: DataFrame, k: int, n_exact: int):
        self.k, self.n_exact = k, n_exact
        queries = queries.drop("point")
        candidates = candidates.drop("point")
        self.query_columns = queries.columns
        self.donor_columns = candidates.columns
        self.schema = StructType(
            queries.schema.fields + extend_schema(candidates, _MATCH_COLUMNS).fields
        )

    def index(
        self, candidates: pa.Table, leaf_points: int = MAX_LEAF_POINTS
    ) -> tuple[pa.Table, KdTree]:
        candidates = candidates.sort_by("neighbor_id")
        return candidates.select(self.donor_columns), KdTree(
            to_matrix(candidates["point"]), self.n_exact, self.k, leaf_points
        )

    def answer(
        self,
        queries: pa.Table | pa.RecordBatch,
        candidates: pa.Table,
        tree: KdTree,
        reach=np.inf,
    ) -> pa.Table:
        if queries.num_rows and candidates.num_rows:
            query_idx, rank, neighbor_idx, distance = tree.nearest(
                to_matrix(queries["point"]), reach
            )
        else:
            query_idx = rank = neighbor_idx = distance = np.empty(0, dtype=np.int64)
        input_cols = (
            queries.select(self.query_columns).take(query_idx).columns
            + candidates.take(neighbor_idx).columns
        )
        match_cols = [(rank + 1).astype(np.int32), distance.astype(float)]
        return pa.table(input_cols + match_cols, names=self.schema.names)

    def meet(self, probes: pa.Table, candidates: pa.Table) -> pa.Table:
        """Search one cell. Leaves are larger when there are too few probes to amortise building a deep tree."""
        leaf_points = int(
            MAX_LEAF_POINTS
            * math.sqrt(max(candidates.num_rows / max(probes.num_rows, 1), 1))
        )
        return self.answer(
            probes, *self.index(candidates, leaf_points), to_vector(probes["reach"])
        )
