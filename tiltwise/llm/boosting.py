"""Gradient-boosted trees for binary classification, with probability calibration."""

from dataclasses import dataclass
from functools import cache

import numpy as np

_N_BINS = 32
_RATE, _RIDGE = 0.3, 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node i has children 2i and 2i + 1; the root is 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, x: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, using histogram-based split finding."""
        edges = np.array([_cuts(column) for column in x.T])
        bins = np.column_stack(
            [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, x.T)]
        )
        flat_bins = bins + np.arange(len(edges)) * _N_BINS
        shape = (n_trees, 2**depth)
        model = cls(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
        margins = np.zeros(len(x))
        row_idx = np.arange(len(x))
        for tree in range(n_trees):
            probs = np.exp(-np.logaddexp(0, -margins))
            gradients, hessians = probs - labels, probs * (1 - probs)
            hist_weights = [
                np.repeat(values, len(edges)) for values in (gradients, hessians)
            ]
            node = np.zeros(len(x), np.int64)
            for width in 2 ** np.arange(depth):
                hist_idx = (flat_bins + node[:, None] * edges.size).ravel()
                cum_grad, cum_hess = (
                    np.bincount(hist_idx, values, width * edges.size)
                    .reshape(-1, *edges.shape)
                    .cumsum(2)
                    for values in hist_weights
                )
                gains = cum_grad**2 / (cum_hess + _RIDGE)
                gains += (cum_grad[..., -1:] - cum_grad) ** 2 / (
                    cum_hess[..., -1:] - cum_hess + _RIDGE
                )
                feature, split_bin = np.divmod(
                    gains.reshape(width, -1).argmax(axis=1), _N_BINS
                )
                model.features[tree, width : 2 * width] = feature
                model.thresholds[tree, width : 2 * width] = edges[feature, split_bin]
                node = 2 * node + (bins[row_idx, feature[node]] > split_bin[node])
            leaf_sums = [
                np.bincount(node, values, 2**depth) for values in (gradients, hessians)
            ]
            model.leaves[tree] = -_RATE * leaf_sums[0] / (leaf_sums[1] + _RIDGE)
            margins += model.leaves[tree, node]
        return model

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the raw margin of each row, summed over all trees.

        Evaluating every split on whole columns is much faster than traversing the trees row by
        row. Splits shared by several nodes are evaluated once.
        """
        totals = np.zeros(len(x))
        columns = np.ascontiguousarray(x.T)

        @cache
        def exceeds_threshold(feature: int, threshold: float) -> np.ndarray:
            return columns[feature] > x.dtype.type(threshold)

        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            split_masks = map(exceeds_threshold, features.tolist(), thresholds.tolist())
            goes_right = np.array([*split_masks]).view(np.uint8)
            leaf_idx = np.arange(len(leaves), dtype=np.min_scalar_type(len(leaves)))[
                :, None
            ]
            while (width := len(leaf_idx) // 2) > 0:
                left, right = leaf_idx[::2], leaf_idx[1::2]
                leaf_idx = left + goes_right[width : 2 * width] * (right - left)
            totals += leaves.take(leaf_idx[0])
        return totals


def fit_isotonic_curve(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to held-out labels and return its (margin, probability) points.

    Uses pool adjacent violators: neighbouring groups merge until their positive rates increase.
    """
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.column_stack(
        [counts, np.bincount(inverse, labels), values * counts]
    ):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, positives, margin_sums = np.array(pools).T
    return margin_sums / counts, positives / counts


def _cuts(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges spaced evenly over the distinct values. The last is infinite."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _N_BINS).round().astype(int)]
