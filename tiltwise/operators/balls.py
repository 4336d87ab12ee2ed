"""A ball tree, with lower bounds on the distance between groups of queries and its balls.

The usual bound is the distance between two centres minus both radii. In fifteen dimensions the
radii are as large as those distances, so it prunes little. Instead, both sides are *projected onto
the line between the centres*: for any direction u of dual norm 1, ``u @ x - u @ q`` is at most the
distance between x and q (Hoelder's inequality). That direction is the unit vector for Euclidean
distance and a smoothed sign vector for Manhattan distance. All queries in a group share it, so a
ball is projected once per group, and a query needs only one dot product to prune the ball.
"""

import math
from collections.abc import Iterator

import numpy as np

LEAF_SIZE = 24
# Number of tree levels descended per traversal step.
_STRIDE = 3
# A query group covers about half the region of a ball, capped at this many queries.
_MAX_GROUP_SIZE = 256
_POWER_STEPS, _BALLS_AT_ONCE = 3, 64
# The smoothed sign saturates at this fraction of the mean absolute difference between the centres.
_FULL_SIGN = 0.5


class BallTree:
    """A balanced tree that recursively bisects ``points`` along their approximate principal axis.

    ``members`` holds the point indices in leaf order. Leaves are padded to equal size with
    duplicate points, whose index is -1.
    """

    def __init__(self, points: np.ndarray):
        self.depth = max(math.ceil(math.log2(len(points) / LEAF_SIZE)), 0)
        padded_size = -(-len(points) // 2**self.depth) << self.depth
        indices = np.arange(padded_size)
        self.points = points.take(indices, axis=0, mode="wrap")
        self._planes = []
        for level in range(self.depth):
            balls = self.balls(level)
            chunks = np.split(balls, range(_BALLS_AT_ONCE, len(balls), _BALLS_AT_ONCE))
            normals = np.concatenate([*map(_approx_principal_axes, chunks)])
            projections = (balls @ normals[:, :, None])[..., 0]
            half = projections.shape[1] // 2
            order = np.argpartition(projections, half, axis=1)
            self._planes.append(
                (normals, projections[np.arange(len(balls)), order[:, half]])
            )
            order = (order + np.arange(0, padded_size, 2 * half)[:, None]).ravel()
            indices = indices.take(order)
            points.take(indices, axis=0, mode="wrap", out=self.points)
        self.members = np.where(indices < len(points), indices, -1)
        self._centers = [self.balls(self.depth).mean(axis=1)]
        for _ in range(self.depth):
            self._centers.insert(
                0, (self._centers[0][::2] + self._centers[0][1::2]) / 2
            )

    def balls(self, level: int) -> np.ndarray:
        """Return the points grouped by ball at ``level``, with shape (balls, points, features)."""
        return self.points.reshape(2**level, -1, self.points.shape[1])

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf each query falls into. Leaves with close indices are spatially close."""
        leaves = np.zeros(len(queries), int)
        for normals, thresholds in self._planes:
            projections = np.einsum("ij,ij->i", queries, normals.take(leaves, axis=0))
            leaves = 2 * leaves + (projections >= thresholds.take(leaves))
        return leaves

    def visits(
        self, queries: np.ndarray, limits: np.ndarray, p: int, density: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (leaves, query indices, lower bounds) within ``limits``, in ascending leaf order.

        Queries should be sorted by their ``home`` leaf and be about ``density`` times as dense as
        the points. The caller may lower ``limits`` in place during iteration.
        """
        stack = [(0, 0, np.arange(len(queries)))]
        while stack:
            level, ball, rows = stack.pop()
            stride = min((self.depth - level - 1) % _STRIDE + 1, self.depth)
            level, start = level + stride, ball << stride
            descendants = slice(start, start + 2**stride)
            balls = self.balls(level)[descendants]
            centers = self._centers[level][descendants]
            group_size = min(
                int(density * balls.shape[1] / 2) + 1, _MAX_GROUP_SIZE, len(rows)
            )
            padded_rows = rows.take(
                np.arange(len(rows) + -len(rows) % group_size), mode="clip"
            )
            bounds = _bounds(
                queries.take(padded_rows.reshape(-1, group_size), axis=0),
                balls,
                centers,
                p,
            )
            bounds = bounds[:, : len(rows)]
            is_near = bounds <= limits.take(rows)
            if level == self.depth:
                leaves, near_idx = np.nonzero(is_near)
                yield start + leaves, rows.take(near_idx), bounds[is_near]
            else:
                children = [
                    (level, i, rows.compress(mask))
                    for i, mask in enumerate(is_near, start)
                ]
                stack += [child for child in reversed(children) if len(child[2])]


def _bounds(
    groups: np.ndarray, balls: np.ndarray, centers: np.ndarray, p: int
) -> np.ndarray:
    """Return lower bounds on each query's distance to any point of a ball, as (balls, queries)."""
    group_size = groups.shape[1]
    diffs = (
        centers[:, None] - np.full(group_size, 1 / group_size, groups.dtype) @ groups
    )
    eps = np.finfo(diffs.dtype).tiny ** 0.5
    if p == 2:
        directions = diffs / (
            np.sqrt(np.einsum("...i,...i", diffs, diffs))[..., None] + eps
        )
    else:
        weights = np.full((diffs.shape[2], 1), _FULL_SIGN / diffs.shape[2], diffs.dtype)
        directions = (diffs / (np.abs(diffs) @ weights + eps)).clip(-1, 1)
    min_projections = (balls @ directions.swapaxes(1, 2)).min(axis=1)
    query_projections = directions.swapaxes(0, 1) @ groups.swapaxes(1, 2)
    return (min_projections[..., None] - query_projections.swapaxes(0, 1)).reshape(
        len(balls), -1
    )


def _approx_principal_axes(balls: np.ndarray) -> np.ndarray:
    """Estimate each ball's first principal axis by power iteration from its max-variance axis."""
    sample = balls[:, :: balls.shape[1] // 256 + 1].astype(float)
    sample -= sample.mean(axis=1, keepdims=True)
    scatter = sample.swapaxes(1, 2) @ sample
    directions = np.eye(balls.shape[2])[np.einsum("ijj->ij", scatter).argmax(axis=1)]
    for _ in range(_POWER_STEPS):
        directions = np.einsum("ijk,ik->ij", scatter, directions)
        directions /= np.abs(directions).max(axis=1, keepdims=True).clip(1e-300)
    return directions.astype(balls.dtype)
