"""Priority sampling of weighted feature rows (Duffield, Lund and Thorup, 2007).

A sample holds every high-weight row and a fraction of the rest. Merging is exact, so the result
does not depend on partitioning. Like other summaries, samples are serialised as plain tuples.
"""

import numpy as np

# (maximum size, priority threshold for inclusion, rows of [priority, weight, *x])
PrioritySample = tuple[int, float, np.ndarray]


def draw(
    x: np.ndarray, weights: np.ndarray, uniforms: np.ndarray, n: int, floor: float
) -> PrioritySample:
    """Sample up to ``n`` rows with the highest priority, ``|weight| / uniform``, above ``floor``.

    A floor near the final threshold means each task emits few rows that the merge later discards.
    """
    priorities = np.abs(weights) / uniforms
    top, threshold = _top_n_by_priority(priorities, n, floor)
    return n, threshold, np.column_stack([priorities[top], weights[top], x[top]])


def merge(one: PrioritySample, other: PrioritySample) -> PrioritySample:
    n, rows = one[0], np.vstack([one[2], other[2]])
    top, threshold = _top_n_by_priority(rows[:, 0], n, max(one[1], other[1]))
    return n, threshold, rows[top]


def members(sample: PrioritySample) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sampled rows' features, weights and inverse inclusion probabilities."""
    _, threshold, rows = sample
    return rows[:, 2:], rows[:, 1], np.maximum(threshold / np.abs(rows[:, 1]), 1)


def volume(sample: PrioritySample) -> float:
    """Return threshold times size, which barely varies with size when weights are similar."""
    return sample[1] * max(len(sample[2]), 1)


def _top_n_by_priority(
    priorities: np.ndarray, n: int, floor: float
) -> tuple[np.ndarray, float]:
    indexes = np.flatnonzero(priorities > floor)
    indexes = indexes[np.argsort(-priorities[indexes])]
    return indexes[:n], float(priorities[indexes[n]]) if len(indexes) > n else floor
