"""A NumPy k-d tree, used to partition the k-nearest-neighbour join into cells and to search within each cell."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

MAX_LEAF_POINTS = 16
PAIRS_PER_CHUNK = 1 << 16
MAX_PAIRS = 1 << 23

Pairs = tuple[np.ndarray, np.ndarray]
Matches = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class KdTree:
    """A spatial index for ``k``-nearest-neighbour search, with up to ``leaf_points`` points per leaf.

    The first ``n_exact`` coordinates form a group key that must match exactly and does not contribute to the
    distance. Points and boxes in other groups get a distance of NaN, which excludes them. All distances,
    including the search radius ``reach``, are squared.
    """

    def __init__(
        self,
        points: np.ndarray,
        n_exact: int,
        k: int,
        leaf_points: int = MAX_LEAF_POINTS,
    ):
        self.n_exact = n_exact
        self.k = k
        self.leaf_points = leaf_points
        self.order = np.arange(len(points))
        columns = np.array(points.T, dtype=float, order="C")
        ranks = np.empty(columns.shape, dtype=np.int64)
        np.put_along_axis(
            ranks, columns.argsort(axis=1, kind="stable"), self.order, axis=1
        )
        start = np.array([0])
        end = np.array([len(points)])
        high = np.full((len(columns), 1), np.inf)
        low, n_nodes, levels = -high, 1, []
        while len(start):
            mins, maxs, axis, threshold, middle = self._cut(columns, ranks, start, end)
            is_split = (end - start > leaf_points) & (mins != maxs).any(axis=0)
            split = np.flatnonzero(is_split)
            left = (n_nodes + 2 * np.cumsum(is_split) - 2) * is_split
            # In an oversized leaf of duplicate points, only the first k can be nearest neighbours.
            capped_end = np.where(
                is_split | (end - start <= leaf_points), end, np.minimum(end, start + k)
            )
            levels.append(
                (start, capped_end, axis, threshold, left, low, high, mins, maxs)
            )
            left_idx = 2 * np.arange(len(split))
            low = low[:, split.repeat(2)]
            high = high[:, split.repeat(2)]
            high[axis[split], left_idx], low[axis[split], left_idx + 1] = threshold[
                split
            ], np.nextafter(threshold[split], np.inf)
            start = np.column_stack([start, middle])[split].ravel()
            end = np.column_stack([middle, end])[split].ravel()
            n_nodes += len(start)
        nodes = [
            np.ascontiguousarray(np.concatenate(parts, axis=-1))
            for parts in zip(*levels)
        ]
        self.start, self.end, self.axis, self.threshold, self.left = nodes[:5]
        # A node's box extends to the enclosing split planes; its hull is the tight bounding box of its points.
        self.boxes, self.hulls, self.columns = (
            nodes[5:7],
            nodes[7:],
            columns.take(self.order, axis=1),
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.zeros(len(points), dtype=np.int64)
        flat = points.ravel()
        active = np.flatnonzero(self.left[node])
        while len(active):
            curr = node[active]
            node[active] = curr = self.left[curr] + (
                flat[active * points.shape[1] + self.axis[curr]] > self.threshold[curr]
            )
            active = active[self.left[curr] > 0]
        return node

    def leaves_within(
        self, points: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, leaf) pairs whose distance is at most the point's ``reach``."""
        return self._descend(points.T.copy(), reach, self.boxes)

    def nearest(
        self, points: np.ndarray, reach: np.ndarray | float = np.inf
    ) -> Matches:
        """Find the ``k`` nearest indexed points within ``reach``, breaking ties by the lower index.

        Returns four arrays: the query index, the zero-based rank, the neighbour index and the squared
        distance.
        """
        chunk_size = max(PAIRS_PER_CHUNK // (self.leaf_points + self.k), 1)
        return self._in_parts(points, np.broadcast_to(reach, len(points)), chunk_size)

    def _in_parts(self, points: np.ndarray, reach: np.ndarray, size: int) -> Matches:
        results = []
        for offset in range(0, len(points), size):
            query, *rest = self._sweep(
                points[offset : offset + size], reach[offset : offset + size]
            )
            results.append((query + offset, *rest))
        return tuple(map(np.concatenate, zip(*results)))

    def _sweep(self, points: np.ndarray, reach: np.ndarray) -> Matches:
        reach = np.fmin(reach, self._reach_from_own_leaf(points))
        columns = points.T.copy()
        query, leaf = self._descend(columns, reach, self.hulls)
        sizes = self.end[leaf] - self.start[leaf]
        if sizes.sum() > MAX_PAIRS and len(points) > 1:
            return self._in_parts(points, reach, len(points) // 2)
        pos = np.arange(sizes.sum()) + np.repeat(
            self.end[leaf] - np.cumsum(sizes), sizes
        )
        query = np.repeat(query, sizes)
        distance = self._length(
            query_col[query] - tree_col[pos]
            for query_col, tree_col in zip(columns, self.columns)
        )
        in_radius = np.flatnonzero(distance <= reach[query])
        query, neighbor, distance = (
            query[in_radius],
            self.order[pos[in_radius]],
            distance[in_radius],
        )
        sort_order = np.lexsort((neighbor, distance, query))
        rank = np.arange(len(sort_order)) - np.searchsorted(
            query[sort_order], query[sort_order]
        )
        top_k = sort_order[rank < self.k]
        return query[top_k], rank[rank < self.k], neighbor[top_k], distance[top_k]

    def _descend(
        self, columns: np.ndarray, reach: np.ndarray, bounds: list[np.ndarray]
    ) -> Pairs:
        """Return the (point index, leaf) pairs within ``reach``.

        ``bounds`` are checked only when crossing a split plane and at the leaves.
        """

        def filter_by_radius(query: np.ndarray, node: np.ndarray) -> Pairs:
            deltas = (
                values - np.minimum(np.maximum(values, low[node]), high[node])
                for values, low, high in zip(
                    (column[query] for column in columns), *bounds
                )
            )
            in_radius = np.flatnonzero(self._length(deltas) <= reach[query])
            return query[in_radius], node[in_radius]

        n_points, leaf_pairs = columns.shape[1], []
        query, node = np.arange(n_points), np.zeros(n_points, dtype=np.int64)
        while len(query):
            left = self.left[node]
            if not left.all():
                leaf_idx = np.flatnonzero(left == 0)
                internal_idx = np.flatnonzero(left > 0)
                leaf_pairs.append((query[leaf_idx], node[leaf_idx]))
                query, node, left = (
                    query[internal_idx],
                    node[internal_idx],
                    left[internal_idx],
                )
            with np.errstate(over="ignore"):
                delta = (
                    columns.ravel()[self.axis[node] * n_points + query]
                    - self.threshold[node]
                )
                is_right, crossing = delta > 0, np.flatnonzero(
                    delta * delta <= reach[query]
                )
            far_pairs = filter_by_radius(
                query[crossing], left[crossing] + ~is_right[crossing]
            )
            query, node = map(np.concatenate, zip((query, left + is_right), far_pairs))
        return filter_by_radius(*map(np.concatenate, zip(*leaf_pairs)))

    def _reach_from_own_leaf(self, points: np.ndarray) -> np.ndarray:
        """Return an upper bound on each point's k-th neighbour distance, using the points stored around its leaf."""
        size = min(2 * (self.leaf_points + self.k), len(self.order))
        if size < self.k:
            return np.full(len(points), np.inf)
        leaf = self.leaf_of(points)
        offset = np.clip(
            (self.start[leaf] + self.end[leaf] - size) // 2, 0, len(self.order) - size
        )
        pos = offset[:, None] + np.arange(size)
        distance = self._length(
            query_col[:, None] - tree_col[pos]
            for query_col, tree_col in zip(points.T, self.columns)
        )
        return np.partition(distance, self.k - 1, axis=1)[:, self.k - 1]

    def _length(self, deltas: Iterable[np.ndarray]) -> np.ndarray:
        """Compute squared distances from per-axis ``deltas``, overwriting them in place.

        Summing axis by axis ensures that rounding never puts a box farther away than a point inside it.
        """
        total = 0.0
        with np.errstate(over="ignore"):
            for axis, delta in enumerate(deltas):
                total += (
                    np.where(delta == 0, 0.0, np.nan)
                    if axis < self.n_exact
                    else np.square(delta, out=delta)
                )
        return total

    def _cut(
        self, columns: np.ndarray, ranks: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> list[np.ndarray]:
        """Sort each node's points along its widest axis and find the value boundary closest to the median.

        Group key axes are split first. Returns, per node, the minimum and maximum coordinates, the split axis,
        the last value before the split, and the split position.
        """
        if not len(self.order):
            return [*np.zeros((2, len(columns), 1)), start, np.zeros(1), start]
        sizes = end - start
        offsets = np.cumsum(sizes) - sizes
        node = np.repeat(np.arange(len(sizes)), sizes)
        pos = np.arange(len(node)) + (start - offsets)[node]
        indices = self.order[pos]
        coords = columns.take(indices, axis=1)
        mins = np.minimum.reduceat(coords, offsets, axis=1)
        maxs = np.maximum.reduceat(coords, offsets, axis=1)
        extent = maxs - mins
        extent[: self.n_exact][extent[: self.n_exact] > 0] = np.inf
        axis = extent.argmax(axis=0)
        row_start = (axis * len(self.order))[node]
        self.order[pos] = indices = indices[
            np.argsort(node * len(self.order) + ranks.ravel()[row_start + indices])
        ]

        values = columns.ravel()[row_start + indices]
        is_boundary = np.ones(len(node) + 1, dtype=bool)
        is_boundary[1:-1] = (values[1:] > values[:-1]) | (node[1:] > node[:-1])
        boundaries = np.flatnonzero(is_boundary)
        median_pos = offsets + sizes / 2
        below, above = boundaries[np.searchsorted(boundaries, median_pos) - [[1], [0]]]
        middle = np.where(median_pos - below <= above - median_pos, below, above)
        return [mins, maxs, axis, values[middle - 1], middle - offsets + start]
