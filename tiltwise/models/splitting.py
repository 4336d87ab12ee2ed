"""Histogram-based node splitting, shared by distributed and task-local tree growth.

Bootstrap counts and feature subsets are derived by hashing the seed, so no per-row state is stored,
task retries are deterministic, and a node's split does not depend on how its rows are partitioned.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tiltwise.models.passes import splitmix64

NODE_COLUMNS = (
    "tree_id bigint, node bigint, feature string, threshold double, n_other bigint, n_fall bigint, "
    "forest_id bigint"
)

# Maximum number of nodes whose histograms are held in memory at once.
NODES_AT_ONCE = 4096

# Map a 16-bit hash to a row's bootstrap count, which is Poisson distributed with mean 1.
_POISSON_CDF_BOUNDS = 2**16 * np.cumsum(
    [1 / (math.e * math.factorial(n)) for n in range(9)]
)
_POISSON_BUCKET_SIZES = np.diff([-1, *_POISSON_CDF_BOUNDS.astype(int)])

# Per node: the best feature (-1 if none), the last bin of the left child, and child class counts.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray]


class Nodes(NamedTuple):
    """Nodes waiting to be split: tree IDs, node IDs within each tree, and bootstrap sizes."""

    trees: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Nodes":
        return Nodes(*(field[indices] for field in self))


@dataclass(frozen=True, eq=False)
class Splitter:
    """Split parameters and logic for one forest. ``thresholds`` has one row per feature."""

    forest_id: int
    features: tuple[str, ...]
    thresholds: np.ndarray
    max_depth: int
    min_leaf: int
    fall_weight: float
    seed: int

    @property
    def counts_per_node(self) -> int:
        return math.isqrt(len(self.features)) * 2 * self._n_bins

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Discretize ``x`` into bin indices of shape (features, rows)."""
        bins = np.array([*map(np.searchsorted, self.thresholds, x.T)])
        return bins.astype(np.min_scalar_type(self._n_bins - 1))

    def copies(self, tree_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return the number of times each row occurs in each tree's bootstrap sample."""
        hashes = splitmix64(
            row_ids, splitmix64(tree_ids, self.seed)[:, None]
        ) >> np.uint64(48)
        lookup = np.arange(len(_POISSON_BUCKET_SIZES), dtype=np.uint8).repeat(
            _POISSON_BUCKET_SIZES
        )
        return lookup.take(hashes.view(np.int64))

    def count(
        self,
        nodes: Nodes,
        bins: np.ndarray,
        labels: np.ndarray,
        node_idx: np.ndarray,
        row_idx: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Build bootstrap-weighted histograms of shape (candidate features, nodes, classes, bins).

        Row ``row_idx[i]`` belongs to node ``node_idx[i]`` with bootstrap count ``weights[i]``.
        """
        slots, weights = (
            2 * node_idx + labels.take(row_idx)
        ) * self._n_bins, weights.astype(float)
        n_slots = 2 * len(nodes.trees) * self._n_bins
        histograms = [
            downcast_counts(
                np.bincount(
                    slots + bins.take(offsets.take(node_idx) + row_idx),
                    weights,
                    n_slots,
                )
            )
            for offsets in self._tried_features(nodes) * bins.shape[1]
        ]
        return np.array(histograms).reshape(-1, len(nodes.trees), 2, self._n_bins)

    def choose(self, nodes: Nodes, histograms: np.ndarray) -> Splits:
        """Find each node's best split by class-weighted Gini gain. Leaf sizes are unweighted."""
        left = histograms.cumsum(axis=3, dtype=float)
        right = left[..., -1:] - left
        n_left = left[:, :, 0] + left[:, :, 1]
        is_valid = np.minimum(n_left, n_left[..., -1:] - n_left) >= self.min_leaf
        imbalance = left[:, :, 1] * right[:, :, 0] - right[:, :, 1] * left[:, :, 0]
        left_weight = left[:, :, 0] + self.fall_weight * left[:, :, 1]
        weight_product = left_weight * (left_weight[..., -1:] - left_weight)
        gain = np.divide(
            imbalance**2, weight_product, np.zeros_like(left_weight), where=is_valid
        )
        node_idx = np.arange(len(nodes.trees))
        best = gain.max(axis=2).argmax(axis=0)
        gain = gain[best, node_idx]
        # Thresholds with no rows between them tie; pick the middle one for the widest margin.
        first_best_bin = gain.argmax(axis=1)
        is_tied = (
            n_left[best, node_idx] == n_left[best, node_idx, first_best_bin][:, None]
        )
        split_bin = first_best_bin + is_tied.sum(axis=1) // 2
        feature = np.where(
            gain.any(axis=1), self._tried_features(nodes)[best, node_idx], -1
        )
        return (
            feature,
            split_bin,
            np.stack(
                [
                    left[best, node_idx, :, split_bin],
                    right[best, node_idx, :, split_bin],
                ],
                axis=1,
            ),
        )

    def apply(self, nodes: Nodes, splits: Splits) -> tuple[pa.Table, Nodes, np.ndarray]:
        """Apply ``splits`` and return the finished nodes, the children to split next, and the
        index of each node's left and right child among those children (-1 if absent).

        A tree whose bootstrap sample is empty has no nodes.
        """
        (tree_ids, node_ids, _), (feature, split_bin, child_counts) = nodes, splits
        is_split = (feature >= 0)[:, None]
        sizes = child_counts.sum(axis=2).astype(int)
        is_splittable = (child_counts.min(axis=2) > 0) & (sizes >= 2 * self.min_leaf)
        is_active = (
            is_split & is_splittable & (2 * node_ids < 2**self.max_depth)[:, None]
        )
        parent, side = np.nonzero(is_active)
        children = Nodes(
            tree_ids[parent], 2 * node_ids[parent] + side, sizes[is_active]
        )

        parent, side = np.nonzero(is_split & ~is_active)
        feature, split_bin = (
            np.append(arr, np.full(len(parent), -1)) for arr in (feature, split_bin)
        )
        counts = np.concatenate(
            [child_counts.sum(axis=1), child_counts[parent, side]]
        ).astype(int)
        finished = {
            "tree_id": np.append(tree_ids, tree_ids[parent]),
            "node": np.append(node_ids, 2 * node_ids[parent] + side),
            "feature": pa.array(self.features).take(
                pa.array(feature, mask=feature < 0)
            ),
            "threshold": pa.array(
                self.thresholds[feature, split_bin], mask=feature < 0
            ),
            "n_other": counts[:, 0],
            "n_fall": counts[:, 1],
            "forest_id": np.full(len(counts), self.forest_id),
        }
        child_idx = np.where(is_active.ravel(), is_active.cumsum() - 1, -1)
        return pa.table(finished).filter(counts.any(axis=1)), children, child_idx

    @property
    def _n_bins(self) -> int:
        return self.thresholds.shape[1] + 1

    def _tried_features(self, nodes: Nodes) -> np.ndarray:
        seeds = splitmix64(nodes.numbers, splitmix64(nodes.trees, self.seed))
        hashes = splitmix64(np.arange(len(self.features)), seeds[:, None])
        return np.ascontiguousarray(
            hashes.argsort(axis=1)[:, : math.isqrt(len(self.features))].T
        )


def route_to_children(
    routing: tuple[np.ndarray, ...],
    bins: np.ndarray,
    node_idx: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    """Return each row's child node index, given each node's feature, split bin and children."""
    feature, split_bin, child_idx = routing
    return child_idx.take(
        2 * node_idx
        + (
            bins.take(feature.take(node_idx) * bins.shape[1] + row_idx)
            > split_bin.take(node_idx)
        )
    )


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
