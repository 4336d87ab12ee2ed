"""Local k-nearest-neighbour search over a bounded point set, run by each task of the kNN join.

Lower bounds and approximate distances are computed in single precision, with a tolerance for
rounding error. They prune all but a few candidate pairs, whose distances are then computed exactly.
"""

import math
from collections.abc import Iterator

import numpy as np

from tiltwise.operators.balls import BallTree

# A query first searches its enclosing ball, sized to hold this many points per requested neighbour.
_SEED_POINTS_PER_NEIGHBOUR = 5
# Leaves are then searched in rounds, by their lower bound as a fraction of the radius, so that the
# radius has already shrunk by the time the many distant leaves are considered.
_SEARCH_ROUND_FRACTIONS = (0.25, 0.5, 1.0)

_POINTS_AT_ONCE = 8192
_VISITS_AT_ONCE = 1 << 19
_PAIRS_AT_ONCE = 8192
# Distances per chunk (sized to fit the CPU cache), and maximum queries per group probing a leaf.
_DISTANCES_AT_ONCE, _PARTY = 65_536, 8

# Parallel arrays of query indices, reference point indices and distances.
NeighbourPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class TileIndex:
    """A ball tree index over the ``reference`` points of one tile."""

    def __init__(self, reference: np.ndarray):
        self._known = reference
        self._center = np.median(reference[:: len(reference) // 256 + 1], axis=0)
        corners = np.array([reference.min(axis=0), reference.max(axis=0)])
        self._unit = np.abs(corners - self._center).max() or 1.0
        self._tree = BallTree(self._rough(reference))

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray, reach: float, k: int, p: int
    ) -> NeighbourPairs:
        """Return each query's ``k`` nearest reference points, ordered by distance, then index.

        Points beyond a query's radius may be omitted. A ball is pruned if its lower bound exceeds
        ``reach`` times that radius, or ``reach`` times the current k-th nearest distance.
        """
        batches = self.nearest_in_runs(queries, radii, reach, k, p)
        pairs = (
            (indices[rows], columns, distances)
            for indices, (rows, columns, distances) in batches
        )
        rows, columns, distances = map(np.concatenate, zip(*pairs))
        order = np.argsort(rows, kind="stable")
        return rows[order], columns[order], distances[order]

    def nearest_in_runs(
        self, queries: np.ndarray, radii: np.ndarray, reach: float, k: int, p: int
    ) -> Iterator[tuple[np.ndarray, NeighbourPairs]]:
        """Run ``nearest`` in batches, yielding query indices and pairs indexed within the batch."""
        scaled = self._rough(queries)
        home_leaves = self._tree.home(scaled)
        density = min(len(queries) / len(self._known), 1)
        for indices in np.array_split(
            np.argsort(home_leaves), len(queries) // _POINTS_AT_ONCE + 1
        ):
            search = _KnnSearch(
                self._tree, self._known, queries[indices], scaled[indices], k, p, reach
            )
            yield indices, search.run(
                home_leaves[indices], radii[indices] / self._unit, density
            )

    def _rough(self, points: np.ndarray) -> np.ndarray:
        """Centre and scale ``points``, and cast them to float32.

        Clipping is safe: a query that far out has a rounding tolerance wider than the whole tile.
        """
        scaled = np.empty(points.shape, np.float32)
        for start in range(0, len(points), _POINTS_AT_ONCE):
            chunk = slice(start, start + _POINTS_AT_ONCE)
            scaled[chunk] = ((points[chunk] - self._center) / self._unit).clip(
                -1e12, 1e12
            )
        return scaled


class _KnnSearch:
    """Search state for one batch of queries: candidate pairs and shrinking search radii."""

    def __init__(
        self,
        tree: BallTree,
        reference: np.ndarray,
        queries: np.ndarray,
        scaled: np.ndarray,
        k: int,
        p: int,
        reach: float,
    ):
        self._tree = tree
        self._known = reference
        self._points = queries
        self._rough = scaled
        self._k, self._p, self._reach = k, p, reach
        self._sizes = np.abs(scaled).sum(axis=1, dtype=float)
        self._radii = np.full(len(queries), 2.0 * scaled.shape[1]) + 2 * self._sizes
        self._limits, self._reaches = np.empty((2, len(queries)), np.float32)
        self._pairs, self._n_loose = [], 0

    def run(
        self, home_leaves: np.ndarray, radii: np.ndarray, density: float
    ) -> NeighbourPairs:
        tree = self._tree
        rows = np.arange(len(home_leaves))
        self._shrink(rows, radii)
        n_seed_leaves = (
            _SEED_POINTS_PER_NEIGHBOUR * self._k * 2**tree.depth / len(tree.members)
        )
        height = min(max(math.ceil(math.log2(n_seed_leaves)), 0), tree.depth)
        self._compare(tree.depth - height, home_leaves >> height, rows, is_home=True)
        probes = tree.visits(self._rough, self._reaches, self._p, density)
        for leaves, rows, bounds in _coalesce_probes(probes):
            is_pending = leaves >> height != home_leaves.take(rows) >> height
            for fraction in _SEARCH_ROUND_FRACTIONS:
                selected = np.flatnonzero(
                    is_pending & (bounds <= (fraction * self._reaches).take(rows))
                )
                is_pending[selected] = False
                self._compare(tree.depth, leaves.take(selected), rows.take(selected))
        rows, columns, _ = self._pairs[0]
        top_k, distances = self._exactly_best(rows, columns)
        return rows[top_k], columns[top_k], distances

    def _allowing_for_rounding(
        self, distances: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        rtol = 4 * (self._rough.shape[1] + 4) * float(np.finfo(np.float32).eps)
        return distances + (distances + self._sizes[rows]) * rtol + 1e-18

    def _shrink(self, rows: np.ndarray, radii: np.ndarray) -> None:
        self._radii[rows] = radii = np.minimum(self._radii[rows], radii)
        self._limits[rows] = self._allowing_for_rounding(radii, rows)
        self._reaches[rows] = self._limits[rows] * self._reach

    def _compare(
        self, level: int, balls: np.ndarray, rows: np.ndarray, is_home=False
    ) -> None:
        """Compare each query with all points in its ball and keep the pairs within its radius.

        ``balls`` must be sorted ascending. Each ball's queries are processed in fixed-size groups,
        padded with -1.
        """
        points = self._tree.balls(level)
        point_ids = self._tree.members
        counts = np.bincount(balls, minlength=len(points))
        group_size = min(len(rows) // (2 * len(points)) + 1, _PARTY)
        padding = -counts % group_size
        groups = np.full(len(rows) + padding.sum(), -1)
        groups[np.arange(len(rows)) + (padding.cumsum() - padding).take(balls)] = rows
        groups = groups.reshape(-1, group_size).T
        limits = np.append(self._limits, np.float32(-1))
        group_balls = np.arange(len(points)).repeat((counts + padding) // group_size)
        ball_size = points.shape[1]
        step = max(_DISTANCES_AT_ONCE // (group_size * points.shape[1]), 256)
        for start in range(0, len(group_balls), step):
            query_idx = groups[:, start : start + step]
            ball_idx = group_balls[start : start + step]
            distances = _distances(
                self._rough.take(query_idx, 0), points.take(ball_idx, 0), self._p
            )
            if is_home and ball_size > self._k:
                distances[:, point_ids.reshape(-1, ball_size)[ball_idx].T < 0] = np.inf
                kth = np.partition(distances, self._k - 1, axis=1)[:, self._k - 1][
                    query_idx >= 0
                ]
                valid_idx = query_idx[query_idx >= 0]
                self._shrink(valid_idx, self._allowing_for_rounding(kth, valid_idx))
                limits[valid_idx] = self._limits[valid_idx]
            matches = np.flatnonzero(distances <= limits.take(query_idx)[:, None])
            slot, offset, group = np.unravel_index(matches, distances.shape)
            pairs = (
                query_idx[slot, group],
                point_ids[ball_idx[group] * ball_size + offset],
                distances.take(matches),
            )
            self._pairs.append([arr[pairs[1] >= 0] for arr in pairs])
            self._n_loose += len(matches)
            if self._n_loose > 8 * self._k * len(self._points):
                self._tighten()
        self._tighten()

    def _tighten(self) -> None:
        """Shrink each radius to the k-th approximate distance and drop the pairs beyond it."""
        rows, columns, approx_distances = map(np.concatenate, zip(*self._pairs))
        # Non-negative floats sort in the same order as their bit patterns.
        sort_keys = np.sort(rows << 32 | approx_distances.view(np.int32))
        counts = np.bincount(rows)
        rows_with_k = np.flatnonzero(counts >= self._k)
        kth = sort_keys[(counts.cumsum() - counts)[rows_with_k] + self._k - 1].astype(
            np.int32
        )
        self._shrink(
            rows_with_k, self._allowing_for_rounding(kth.view(np.float32), rows_with_k)
        )
        keep_idx = np.flatnonzero(approx_distances <= self._limits.take(rows))
        if len(keep_idx) > 2 * self._k * len(self._points):
            keep_idx = keep_idx[
                self._exactly_best(rows[keep_idx], columns[keep_idx])[0]
            ]
        self._pairs, self._n_loose = [
            (rows[keep_idx], columns[keep_idx], approx_distances[keep_idx])
        ], 0

    def _exactly_best(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact distances of each query's k nearest pairs, in order."""
        distances = np.empty(len(rows))
        for start in range(0, len(rows), _PAIRS_AT_ONCE):
            chunk = slice(start, start + _PAIRS_AT_ONCE)
            diffs = self._points.take(rows[chunk], 0) - self._known.take(
                columns[chunk], 0
            )
            distances[chunk] = (np.abs(diffs) ** self._p).sum(axis=1) ** (1 / self._p)
        # A composite (row, distance, column) key sorts several times faster than three keys.
        ranks = np.unique(distances, return_inverse=True)[1]
        order = np.argsort((rows * len(rows) + ranks) * len(self._known) + columns)
        counts = np.bincount(rows)
        top_k = order[
            np.arange(len(rows)) - np.repeat(counts.cumsum() - counts, counts) < self._k
        ]
        return top_k, distances[top_k]


def _coalesce_probes(probes: Iterator[tuple]) -> Iterator[list[np.ndarray]]:
    buffer, n_buffered = [], 0
    for batch in probes:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch[0])) >= _VISITS_AT_ONCE:
            yield [*map(np.concatenate, zip(*buffer))]
            buffer, n_buffered = [], 0
    if buffer:
        yield [*map(np.concatenate, zip(*buffer))]


def _distances(guests: np.ndarray, balls: np.ndarray, p: int) -> np.ndarray:
    """Compute the distances between each group's queries and the points of its ball.

    ``guests`` holds the queries, with shape (queries, groups, features), and ``balls`` has shape
    (groups, points, features). The result has shape (queries, points, groups).
    """
    total, diffs = np.zeros((2, len(guests), balls.shape[1], len(balls)), np.float32)
    for query_coords, point_coords in zip(
        guests.transpose(2, 0, 1).copy(), balls.T.copy()
    ):
        np.subtract(query_coords[:, None], point_coords, out=diffs)
        total += np.square(diffs, out=diffs) if p == 2 else np.abs(diffs, out=diffs)
    return np.sqrt(total, out=total) if p == 2 else total
