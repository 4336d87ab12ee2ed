"""Candidate split thresholds, computed from per-class quantile sketches of all training rows.

Each class contributes half of a feature's thresholds regardless of class imbalance. Thresholds are
denser in the tails of each class, where it overlaps the other class.
"""

from collections.abc import Collection

import numpy as np

from tiltwise.models.base import TrainingSet
from tiltwise.operators.batches import to_matrix

_SKETCH_POINTS = 257


def candidate_thresholds(
    training: TrainingSet, configs: Collection[tuple[frozenset[int], int]]
) -> dict[tuple[frozenset[int], int], np.ndarray]:
    """Compute ascending thresholds, one row per feature, for each (held-out folds, bin count) pair.

    A single pass sketches every fold and class; each fit then merges its training folds' sketches.
    """
    sketches = training.quantiles(
        max(_SKETCH_POINTS, *(2 * n_bins + 1 for _, n_bins in configs))
    )
    n_features = len(training.features)
    groups = sketches.select(["row_fold", "label", "n"])
    folds, labels, sizes = (
        column.to_numpy()[::n_features] for column in groups.columns
    )
    by_feature = (
        to_matrix(sketches["points"]).reshape(len(folds), n_features, -1).swapaxes(0, 1)
    )
    thresholds = {}
    for held_out, n_bins in configs:
        is_train = ~np.isin(folds, [*held_out])
        cuts = [
            _cuts(points[is_train], labels[is_train], sizes[is_train], n_bins - 1)
            for points in by_feature
        ]
        thresholds[held_out, n_bins] = np.array(cuts)
    return thresholds


def _cuts(
    points: np.ndarray, labels: np.ndarray, sizes: np.ndarray, n_cuts: int
) -> np.ndarray:
    """Return the midpoints adjacent to each class's quantiles, toward the other class's median.

    ``points`` has one sketch per row. The result is padded to ``n_cuts`` with infinity.
    """
    values = np.unique(points)
    gap_idx = np.arange(len(values) - 1)
    if len(gap_idx) > n_cuts:
        class_masks = [labels == label for label in np.unique(labels)]
        levels = np.sin(np.linspace(0, np.pi / 2, n_cuts // len(class_masks))) ** 2
        quantiles = []
        for mask in class_masks:
            weights = sizes[mask].repeat(points.shape[1])
            pooled = points[mask].ravel()
            quantiles.append(
                np.quantile(pooled, levels, weights=weights, method="inverted_cdf")
            )
        adjacent_gaps = [
            np.searchsorted(values, current) - (current > np.median(other))
            for current, other in zip(quantiles, reversed(quantiles))
        ]
        gap_idx = np.intersect1d(gap_idx, adjacent_gaps)
    return np.append(
        (values[gap_idx] + values[gap_idx + 1]) / 2,
        np.full(n_cuts - len(gap_idx), np.inf),
    )
