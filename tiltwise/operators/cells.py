"""k-d tree spatial partitioning, and bounding boxes of the points in each cell.

Cell boundaries affect only performance, never search results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Rounding error must not prune a box whose nearest point lies exactly on the search radius.
_GAP_TOLERANCE_FACTOR = 1 - 1e-9
_MERGED, _OPENED_AT_ONCE = 4, 1024

# Parallel arrays of point indices and cell IDs.
CellProbes = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Cells:
    """``2 ** depth`` k-d cells. Node i splits into 2i and 2i + 1 at ``cut[i]`` along ``axis[i]``.

    The root is node 1. Cells are numbered from 0, and cells with close IDs are spatially close.
    """

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Build cells by recursively splitting ``sample`` at its max-variance axis's median."""
        cells = cls(depth, np.zeros(2**depth, int), np.zeros(2**depth))
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            if node < 2 ** depth and len(points):
                axis = cells.axis[node] = points.std(axis=0).argmax()
                cells.cut[node] = np.median(points[:, axis])
                is_above = points[:, axis] > cells.cut[node]
                stack += [
                    (2 * node, points[~is_above]),
                    (2 * node + 1, points[is_above]),
                ]
        return cells

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axis[nodes]] > self.cut[nodes])
        return nodes - 2**self.depth


@dataclass(frozen=True, eq=False)
class Boxes:
    """Axis-aligned bounding boxes of the points in ``cells``, one row per cell."""

    cells: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def within(
        self, points: np.ndarray, radii: np.ndarray, p: int
    ) -> Iterator[CellProbes]:
        """Yield batches of (point index, cell) pairs whose box is within the point's radius.

        Neighbouring boxes are first tested as one merged box, which prunes most distant ones.
        """
        candidates = [(np.arange(len(points)), np.zeros(len(points), int))]
        if len(self.cells) > _MERGED:
            candidates = self._merged.within(points, radii, p)
        for rows, groups in candidates:
            for start in range(0, len(rows), _OPENED_AT_ONCE):
                chunk = slice(start, start + _OPENED_AT_ONCE)
                yield self._opened(rows[chunk], groups[chunk], points, radii, p)

    def _opened(
        self,
        rows: np.ndarray,
        groups: np.ndarray,
        points: np.ndarray,
        radii: np.ndarray,
        p: int,
    ) -> CellProbes:
        """Test each point against the individual boxes in its group."""
        rows = rows.repeat(_MERGED)
        boxes = (_MERGED * groups[:, None] + range(_MERGED)).ravel()
        rows = rows[boxes < len(self.cells)]
        boxes = boxes[boxes < len(self.cells)]
        gaps = np.abs(
            points[rows].clip(self.low[boxes], self.high[boxes]) - points[rows]
        )
        is_near = (gaps**p).sum(axis=1) * _GAP_TOLERANCE_FACTOR <= radii[rows] ** p
        return rows[is_near], self.cells[boxes[is_near]]

    @cached_property
    def _merged(self) -> "Boxes":
        starts = np.arange(0, len(self.cells), _MERGED)
        extents = np.minimum.reduceat(self.low, starts), np.maximum.reduceat(
            self.high, starts
        )
        return Boxes(np.arange(len(starts)), *extents)
