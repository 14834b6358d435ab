"""Storage and scoring of a fitted random forest, represented as small tree tops plus a table of subtrees.

Trees are stored in groups. Groups within ``BROADCAST_GROVE_BYTES`` are read by every task, which keeps a running
score sum per row. Tasks stream the subtrees from their table one chunk at a time, unless the forest is within
``COLLECTED_BYTES``, in which case the driver assembles and broadcasts it. For larger groups, rows are routed through
the broadcast tops of a few trees at a time and then shuffled to the subtrees they reach.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, length, lit, zip_with

from auditcast.functions.arrays import array_literal
from auditcast.models.base import Model, passthrough_columns
from auditcast.models.scoring import broadcast_model
from auditcast.models.trees.binning import Binning
from auditcast.models.trees.growth import Tree
from auditcast.operators.batches import (
    flat_map_batches,
    freeze_imports,
    from_matrix,
    to_matrix,
    to_vector,
)
from auditcast.operators.joins import cogroup_by_cell
from auditcast.runtime import (
    run_concurrently,
    materialize,
    scratch_space,
    create_small_df,
    stage,
)

BROADCAST_GROVE_BYTES = 1 << 30
COLLECTED_BYTES = 16 << 20
CRATE_BYTES = 32 << 20
# Limits how much one task reads. Tree groups beyond this limit are scored in additional scans.
GROVE_BYTES_PER_SCAN = 2 << 30
# While streaming subtrees, a task keeps in memory its rows and the subtree roots they reach in the current group.
ROWS_PER_TASK = 1 << 21
PATHS_PER_TASK = 1 << 25
TREES_PER_SHUFFLE = 4
PATHS_PER_STEP = 1 << 17

# The fraud rate predicted by a tree whose bootstrap sample is empty.
NEUTRAL_SCORE = 0.5
UNLIMITED = 1 << 30


class TreeTops(NamedTuple):
    """The upper levels of ``n_trees`` trees.

    For each node, ``bundle_of`` is the ID of the bundle that holds its subtree, or -1 if none, and ``root_of`` is
    the index of the subtree's root within that bundle.
    """

    n_trees: int
    trees: Tree
    bundle_of: np.ndarray
    root_of: np.ndarray


class ForestTruncation(NamedTuple):
    """The first ``n_trees`` trees of a forest, truncated at ``max_depth``."""

    n_trees: int
    max_depth: int = UNLIMITED


@dataclass(frozen=True)
class TreeGroup:
    """A subset of a forest's trees. ``bundles`` holds each bundle's ID (``cell``) and pickled ``subtrees``."""

    crowns: TreeTops
    bundles: DataFrame

    @cached_property
    def n_bytes(self) -> int:
        """The measured size of the tree tops and subtrees, in bytes."""
        subtree_bytes = self.bundles.agg(F.sum(length("subtrees"))).first()[0] or 0
        return subtree_bytes + sum(array.nbytes for array in self.crowns.trees)

    @property
    def is_small(self) -> bool:
        """Whether the group is small enough for every task to read in full."""
        return self.n_bytes <= BROADCAST_GROVE_BYTES

    @cached_property
    def crates(self) -> DataFrame:
        """The ``bundles`` packed into chunks, each a pickled list of about ``CRATE_BYTES``."""

        def pack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bundles = [
                (row["cell"], row["subtrees"])
                for batch in batches
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"bundles": [pickle.dumps(sorted(bundles))]})

        coalesced_df = self.bundles.coalesce(math.ceil(self.n_bytes / CRATE_BYTES))
        return materialize(coalesced_df.mapInArrow(pack_bundles, "bundles binary"))

    @cached_property
    def broadcast(self) -> Broadcast:
        """A broadcast of the assembled trees, cached so that they are collected only once."""
        return broadcast_model(self.bundles.sparkSession, self.graft())

    def graft(self) -> Tree:
        """Collect the subtrees and attach them to the tree tops."""
        top = self.crowns.trees
        parts = [Tree(top.split.copy(), top.left.copy(), top.value.copy())]
        offset = len(top.left)
        for bundle_id, payload in self.bundles.collect():
            split, left, value = pickle.loads(payload)
            subtrees = Tree(split, np.where(left > 0, left + offset, 0), value)
            subtree_roots = np.flatnonzero(self.crowns.bundle_of == bundle_id)
            for top_array, subtree_array in zip(parts[0], subtrees):
                top_array[subtree_roots] = subtree_array[
                    self.crowns.root_of[subtree_roots]
                ]
            subtrees.left[self.crowns.root_of[subtree_roots]] = 0
            parts.append(subtrees)
            offset += len(left)
        return Tree(*map(np.concatenate, zip(*parts)))

    def shares(
        self,
        examples: DataFrame,
        binning: Binning,
        roots: range,
        truncations: Sequence[ForestTruncation],
    ) -> DataFrame:
        """Return ``row_id, shares``: the score per truncation of each tree in ``roots``, without collecting subtrees."""
        tops_broadcast = broadcast_model(examples.sparkSession, self.crowns)
        n_trees, max_depths = np.array(truncations).T[:, :, None]

        def traverse_tops(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            tree_tops = tops_broadcast.value
            bins = binning.bins(batch)
            example_columns = {"row_id": batch["row_id"], "bins": from_matrix(bins.T)}
            for root in roots:
                node = tree_tops.trees.descend(binning, bins, root)
                end_nodes, depths = tree_tops.trees.ancestors(node, max_depths)
                # Each truncation's remaining depth in the subtree; negative if it doesn't reach one.
                remaining_depth = np.where(
                    (tree_tops.bundle_of[node] >= 0) & (root < n_trees),
                    max_depths - depths,
                    -1,
                )
                scores = tree_tops.trees.value[end_nodes] * (
                    (remaining_depth < 0) & (root < n_trees)
                )
                routing_columns = {
                    "cell": tree_tops.bundle_of[node],
                    "root": tree_tops.root_of[node],
                    "reach": from_matrix(remaining_depth.T),
                }
                yield pa.record_batch(
                    {
                        **example_columns,
                        **routing_columns,
                        "shares": from_matrix(scores.T),
                    }
                )

        def traverse_subtrees(routed_rows: pa.Table, bundle: pa.Table) -> pa.Table:
            scores = to_matrix(routed_rows["shares"]).T
            remaining_depth = to_matrix(routed_rows["reach"]).T
            if routed_rows.num_rows:
                scores = np.where(
                    remaining_depth < 0,
                    scores,
                    _score_subtrees(binning, routed_rows, bundle, remaining_depth),
                )
            return pa.table(
                {"row_id": routed_rows["row_id"], "shares": from_matrix(scores.T)}
            )

        schema = "row_id bigint, bins array<int>, cell bigint, root bigint, reach array<bigint>, shares array<double>"
        routed_df = stage(flat_map_batches(examples, traverse_tops, schema))
        scored_df = routed_df.filter(col("cell") < 0).select("row_id", "shares")
        pending_df = routed_df.filter(col("cell") >= 0)
        n_bundles = self.crowns.bundle_of.max() + 1
        return scored_df.union(
            cogroup_by_cell(
                pending_df, self.bundles, traverse_subtrees, scored_df.schema, n_bundles
            )
        )


@dataclass(frozen=True)
class ForestModel(Model):
    """A fitted forest. Its score is the mean fraud rate predicted by its trees."""

    binning: Binning
    groves: list[TreeGroup]

    @property
    def n_trees(self) -> int:
        """The number of trees across all groups."""
        return sum(group.crowns.n_trees for group in self.groves)

    def score(self, examples: DataFrame) -> DataFrame:
        return self.score_cuts(examples, [ForestTruncation(self.n_trees)]).withColumn(
            "score", col("score")[0]
        )

    def score_cuts(
        self, examples: DataFrame, truncations: Sequence[ForestTruncation]
    ) -> DataFrame:
        """Like :meth:`score`, but the ``score`` column is an array with one score per truncation."""
        tree_offsets = accumulate(
            (group.crowns.n_trees for group in self.groves), initial=0
        )
        parts = [
            (
                group,
                [
                    truncation._replace(
                        n_trees=min(truncation.n_trees - offset, group.crowns.n_trees)
                    )
                    for truncation in truncations
                ],
            )
            for group, offset in zip(self.groves, tree_offsets)
            if offset < max(truncations).n_trees
        ]
        small_parts, large_parts = (
            [part for part in parts if part[0].is_small == is_small]
            for is_small in (True, False)
        )
        zero_scores = array_repeat(lit(0.0), len(truncations))
        rows = (
            self._sum_by_shuffles(examples, large_parts)
            if large_parts
            else examples.withColumn("shares", zero_scores)
        )
        sizes = [group.n_bytes for group, _ in small_parts]
        add_scores = (
            self._add_by_scan
            if sum(sizes) <= COLLECTED_BYTES
            else self._add_from_crates
        )
        scan_ids = np.cumsum(sizes) // GROVE_BYTES_PER_SCAN
        for scan_id in np.unique(scan_ids):
            scan_parts = [
                part
                for part, part_scan_id in zip(small_parts, scan_ids)
                if part_scan_id == scan_id
            ]
            rows = add_scores(stage(rows) if scan_id else rows, scan_parts)
        means = zip_with(
            "shares",
            array_literal([truncation.n_trees for truncation in truncations]),
            lambda total, n: total / n,
        )
        return rows.select(*passthrough_columns(examples), means.alias("score"))

    def _add_by_scan(
        self, rows: DataFrame, parts: list[tuple[TreeGroup, list[ForestTruncation]]]
    ) -> DataFrame:
        binning = self.binning
        broadcasts = [(group.broadcast, truncations) for group, truncations in parts]

        def add_scores(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            bins = binning.bins(batch)
            totals = to_matrix(batch["shares"])
            for trees, truncations in broadcasts:
                totals = (
                    totals + _sum_leaf_scores(trees.value, binning, bins, truncations).T
                )
            yield batch.set_column(
                batch.schema.get_field_index("shares"), "shares", from_matrix(totals)
            )

        return flat_map_batches(rows, add_scores, rows.schema)

    def _add_from_crates(
        self, rows: DataFrame, parts: list[tuple[TreeGroup, list[ForestTruncation]]]
    ) -> DataFrame:
        """Score each task's rows against every chunk. Unlike a cross join, ``RDD.cartesian`` buffers neither side."""
        spark = rows.sparkSession
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        packed_df = materialize(
            flat_map_batches(rows, _pack_batch, "content binary, n_rows bigint")
        )
        n_rows = packed_df.agg(F.sum("n_rows")).first()[0]
        if not n_rows:
            return rows
        rows_per_task = min(
            ROWS_PER_TASK,
            PATHS_PER_TASK
            / max(
                max(truncations).n_trees + 2 * len(truncations)
                for _, truncations in parts
            ),
        )
        n_tasks = min(
            n_cores * math.ceil(n_rows / rows_per_task / n_cores),
            math.ceil(8 * n_rows / rows_per_task),
        )

        chunk_dfs = run_concurrently(spark, lambda part: part[0].crates, parts)
        tagged_dfs = (
            df.withColumn("grove_no", lit(group_idx))
            for group_idx, df in enumerate(chunk_dfs)
        )
        # An empty chunk keeps the rows in the Cartesian product even if no tree has subtrees.
        empty_chunk_df = create_small_df(
            spark, [(pickle.dumps([]), 0)], "bundles binary, grove_no int"
        )
        chunks_df = reduce(DataFrame.union, tagged_dfs, empty_chunk_df)
        tops_broadcast = broadcast_model(
            spark, [(group.crowns, truncations) for group, truncations in parts]
        )
        pairs_rdd = (
            packed_df.repartition(n_tasks)
            .rdd.glom()
            .cartesian(chunks_df.rdd.coalesce(1))
        )
        scored_df = spark.createDataFrame(
            pairs_rdd.mapPartitions(
                partial(_score_packed_batches, self.binning, tops_broadcast)
            ),
            "content binary",
        )
        return flat_map_batches(
            scored_df,
            lambda batch: _deserialize_batches(batch["content"].to_pylist()),
            rows.schema,
        )

    def _sum_by_shuffles(
        self, examples: DataFrame, parts: list[tuple[TreeGroup, list[ForestTruncation]]]
    ) -> DataFrame:
        """Sum scores per example a few trees at a time, deleting each step's intermediate data before the next."""
        rows, totals_df = stage(examples), None
        for group, truncations in parts:
            sums = F.array(
                *(F.sum(col("shares")[i]) for i in range(len(truncations)))
            ).alias("shares")
            roots = range(max(truncations).n_trees)
            for start in roots[::TREES_PER_SHUFFLE]:
                with scratch_space(rows.sparkSession):
                    scores_df = group.shares(
                        rows,
                        self.binning,
                        roots[start : start + TREES_PER_SHUFFLE],
                        truncations,
                    )
                    combined_df = (
                        scores_df if totals_df is None else scores_df.union(totals_df)
                    )
                    totals_df = materialize(combined_df.groupBy("row_id").agg(sums))
        return rows.join(totals_df, "row_id")


class _RoutedRows:
    """Binned rows routed through a group's tree tops and queued by bundle. ``totals`` has shape (truncations, rows)."""

    def __init__(
        self,
        binning: Binning,
        bins: np.ndarray,
        totals: np.ndarray,
        tree_tops: TreeTops,
        truncations: Sequence[ForestTruncation],
    ):
        self.binning = binning
        self.bins = bins
        self.totals = totals
        self.waiting = defaultdict(list)
        (n_trees, max_depths), top = np.array(truncations).T, tree_tops.trees
        self.is_uncut = max_depths.min() == UNLIMITED
        all_rows = np.arange(bins.shape[1], dtype=np.int32)
        # Each entry tracks the remaining depth per truncation, which is negative once a truncation has ended.
        stack = [
            (root, np.where(root < n_trees, max_depths, -1), all_rows)
            for root in range(n_trees.max())
        ]
        while stack:
            node, remaining_depth, rows = stack.pop()
            if tree_tops.bundle_of[node] >= 0:
                self.waiting[tree_tops.bundle_of[node]].append(
                    (tree_tops.root_of[node], remaining_depth, rows)
                )
                continue
            self._add(
                remaining_depth == 0 if top.left[node] else remaining_depth >= 0,
                rows,
                top.value[node],
            )
            if top.left[node] and remaining_depth.max() > 0:
                goes_right = binning.goes_right(
                    bins[binning.feature_of[top.split[node]]].take(rows),
                    top.split[node],
                )
                stack += [
                    (
                        top.left[node] + side,
                        remaining_depth - 1,
                        rows.compress(goes_right == side),
                    )
                    for side in (False, True)
                ]

    def cross(self, cell: int, subtrees: Tree) -> None:
        """Score the rows queued for bundle ``cell`` and add the results to ``totals``."""
        roots, remaining_depths, rows = zip(*self.waiting.pop(cell))
        sizes = [len(subtree_rows) for subtree_rows in rows]
        end_nodes = subtrees.descend(
            self.binning,
            self.bins.take(np.concatenate(rows), 1),
            np.repeat(roots, sizes),
        )
        if not self.is_uncut:
            end_nodes, _ = subtrees.ancestors(
                end_nodes, np.repeat(remaining_depths, sizes, axis=0).T
            )
        for remaining_depth, subtree_rows, scores in zip(
            remaining_depths,
            rows,
            np.split(subtrees.value[end_nodes], np.cumsum(sizes)[:-1], axis=-1),
        ):
            self._add(remaining_depth >= 0, subtree_rows, scores)

    def leave(self) -> None:
        """Add ``NEUTRAL_SCORE`` for rows still queued, whose bundles are missing because they had no training rows."""
        for _, remaining_depth, rows in chain(*self.waiting.values()):
            self._add(remaining_depth >= 0, rows, NEUTRAL_SCORE)

    def _add(
        self, truncation_mask: np.ndarray, rows: np.ndarray, shares: np.ndarray | float
    ) -> None:
        for truncation_idx in np.flatnonzero(truncation_mask):
            np.add.at(
                self.totals[truncation_idx],
                rows,
                shares[truncation_idx] if np.ndim(shares) == 2 else shares,
            )


def _score_packed_batches(
    binning: Binning, groves: Broadcast, meetings: Iterator[tuple[list[Row], Row]]
) -> Iterator[tuple[bytes]]:
    """Add the scores from all chunks to a task's packed batches. ``meetings`` pairs the same batches with each chunk."""
    freeze_imports()
    packed_batches, first_chunk = next(meetings)
    payloads = [packed.content for packed in packed_batches]
    if not payloads:
        return
    bin_dtype = np.min_scalar_type(binning.n_bins)
    columns = (
        (binning.bins(batch).astype(bin_dtype), to_matrix(batch["shares"]).T)
        for batch in _deserialize_batches(payloads)
    )
    bins, totals = (np.ascontiguousarray(np.hstack(parts)) for parts in zip(*columns))
    get_routed_rows = cache(
        lambda group_idx: _RoutedRows(binning, bins, totals, *groves.value[group_idx])
    )
    for chunk in chain([first_chunk], (chunk for _, chunk in meetings)):
        for bundle_id, payload in pickle.loads(chunk.bundles):
            if bundle_id in get_routed_rows(chunk.grove_no).waiting:
                get_routed_rows(chunk.grove_no).cross(bundle_id, pickle.loads(payload))
    for group_idx in range(len(groves.value)):
        get_routed_rows(group_idx).leave()
    for batch, scores in zip(
        _deserialize_batches(payloads),
        np.split(totals.T, np.cumsum([packed.n_rows for packed in packed_batches])),
    ):
        yield (
            _serialize_batch(
                batch.set_column(
                    batch.schema.get_field_index("shares"),
                    "shares",
                    from_matrix(scores),
                )
            ),
        )


def _pack_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        pa.record_batch(
            {"content": [_serialize_batch(batch, "zstd")], "n_rows": [batch.num_rows]}
        )
    ]


def _serialize_batch(batch: pa.RecordBatch, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(payloads: Sequence[bytes]) -> Iterator[pa.RecordBatch]:
    return (pa.ipc.open_stream(payload).read_next_batch() for payload in payloads)


def _sum_leaf_scores(
    trees: Tree,
    binning: Binning,
    bins: np.ndarray,
    truncations: Sequence[ForestTruncation],
) -> np.ndarray:
    """Sum the leaf fraud rates across trees for each truncation and row."""
    n_trees, max_depths = np.array(truncations).T[:, :, None, None]
    roots = np.arange(n_trees.max())[:, None]
    totals = np.zeros((len(truncations), bins.shape[1]))
    if max_depths.min() == UNLIMITED:
        return (trees.predict(binning, bins, roots) * (roots < n_trees)).sum(axis=1)
    for root_batch in np.array_split(
        roots, min(len(roots) * bins.shape[1] // PATHS_PER_STEP + 1, len(roots))
    ):
        end_nodes, _ = trees.ancestors(
            trees.descend(binning, bins, root_batch), max_depths
        )
        totals += (trees.value[end_nodes] * (root_batch < n_trees)).sum(axis=1)
    return totals


def _score_subtrees(
    binning: Binning, routed_rows: pa.Table, bundle: pa.Table, reach: np.ndarray
) -> np.ndarray | float:
    if not bundle.num_rows:
        return NEUTRAL_SCORE
    subtrees = pickle.loads(bundle["subtrees"][0].as_buffer())
    leaves = subtrees.descend(
        binning, to_matrix(routed_rows["bins"]).T, to_vector(routed_rows["root"])
    )
    return subtrees.value[subtrees.ancestors(leaves, reach)[0]]
