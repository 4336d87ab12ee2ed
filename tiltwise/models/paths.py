"""Warm starts along a hyperparameter sweep of RBF SVMs in which only gamma or only C varies.

A sweep is split into segments of similar values. The largest value in a segment is the hardest to
approximate, so it is fitted from scratch and selects the landmarks. The smallest warm-starts from
its weights, and the rest interpolate between the two and need few steps. Segments run concurrently.

On large datasets, a fold's remaining fits *pool* their landmarks so that each pass computes the
row-to-landmark distances once for all of them. Convergence is still checked per fit, and a fit
leaves the pool as soon as it is close enough to its own exact solution.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from operator import attrgetter

from tiltwise.models.newton import Descent, run_solvers
from tiltwise.models.passes import TrainingPasses
from tiltwise.models.radial import RadialDescent

# Max value ratio and min fits per segment. With fewer fits, waiting costs more than it saves.
_SPAN, _LEAST_FITS = 2.5, 4
# Max gamma ratio and min rows per pool. With fewer rows, waiting costs more than it saves.
_POOL_SPAN, _LEAST_POOLED_ROWS = 4, 16_384

_GAMMA = attrgetter("basis.gamma")
_COST = attrgetter("c")
_PATH_GROUP_KEY = attrgetter(
    "held_out", "fall_weight", "max_landmarks", "max_gain_left"
)


def solve_with_warm_starts(passes: TrainingPasses, descents: Sequence[Descent]) -> None:
    """Run all solvers to convergence, warm-starting from finished neighbours where possible."""
    deferred, segments = set(), {}
    ungrouped = [descent for descent in descents if isinstance(descent, RadialDescent)]
    for get_varied, get_fixed in ((_GAMMA, _COST), (_COST, _GAMMA)):
        for segment in _stretches(ungrouped, get_varied, get_fixed):
            deferred.update(segment[1:])
            segments[segment[0]] = segments[segment[-1]] = segment, get_varied
        ungrouped = [d for d in ungrouped if d not in deferred and d not in segments]
    pools = {descent: pool for pool in _group_into_pools(ungrouped) for descent in pool}
    for descent in pools:
        descent.is_pooled = True

    def start_dependents(finished: Descent) -> list[RadialDescent]:
        if finished in pools:
            return _grow_shared_landmarks(pools[finished])
        if finished not in segments:
            return []
        (high, *interior, low), get_value = segments[finished]
        if finished is high:
            low.start_from(high)
            return [low]
        span = math.log(get_value(high) / get_value(low)) or 1
        for descent in interior:
            descent.start_between(
                high, low, math.log(get_value(high) / get_value(descent)) / span
            )
        return interior

    run_solvers(
        passes,
        [descent for descent in descents if descent not in deferred],
        start_dependents,
    )


def _stretches(
    descents: list[RadialDescent], get_varied: Callable, get_fixed: Callable
) -> Iterator[list[RadialDescent]]:
    sweeps = {}
    for descent in sorted(descents, key=get_varied, reverse=True):
        segments = sweeps.setdefault(
            (get_fixed(descent), *_PATH_GROUP_KEY(descent)), []
        )
        if not segments or get_varied(segments[-1][0]) > _SPAN * get_varied(descent):
            segments.append([])
        segments[-1].append(descent)
    return (
        seg
        for segments in sweeps.values()
        for seg in segments
        if len(seg) >= _LEAST_FITS
    )


def _group_into_pools(descents: list[RadialDescent]) -> Iterator[list[RadialDescent]]:
    groups = {}
    for descent in sorted(descents, key=_GAMMA, reverse=True):
        pools = groups.setdefault(
            (id(descent.basis.landmarks), *_PATH_GROUP_KEY(descent)), []
        )
        if not pools or _GAMMA(pools[-1][0]) > _POOL_SPAN * _GAMMA(descent):
            pools.append([])
        pools[-1].append(descent)
    return (
        pool
        for pools in groups.values()
        for pool in pools
        if pool[0].n_rows >= _LEAST_POOLED_ROWS
    )


def _grow_shared_landmarks(pool: list[RadialDescent]) -> list[RadialDescent]:
    """Once the whole pool has stopped, resume fits needing landmarks with the largest request."""
    growing = [descent for descent in pool if len(descent.wants)]
    if not growing or not all(descent.done for descent in pool):
        return []
    top_requester = max(
        growing, key=lambda d: (len(d.wants), d.gain_left, _GAMMA(d), d.c)
    )
    landmarks = top_requester.basis.with_landmarks(top_requester.wants).landmarks
    for descent in growing:
        descent.grow(landmarks)
    return growing
