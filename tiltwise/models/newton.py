"""Newton solver that fits many regularised margin models in shared passes over the training data.

A pass is one Spark job that aggregates the loss, gradient and Hessian of every unconverged model.
A full grid of hyperparameters and folds converges in about ten passes, whereas fitting the models
one by one with a first-order method scans the data about a hundred times per model.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tiltwise.models import priority
from tiltwise.models.basis import Basis, BasisExpansion
from tiltwise.models.losses import Loss
from tiltwise.models.passes import TrainingBlock, TrainingPasses
from tiltwise.models.quadratic import minimize_quadratic

_log = logging.getLogger(__name__)

MAX_PASSES = 500

WARM_WIDTH, _WIDTH_SHRINK = 0.1, 0.2

# Early hinge steps may overshoot by this factor; requiring monotone descent doubles the passes.
_MAX_OVERSHOOT = 2.0
_OVERSHOOT_STEPS = 40


class TrialResult(NamedTuple):
    """Evaluation of a trial point: its objective, smoothed objective (``merit``), smoothing gap,
    predicted decrease from the next step (``gain``), and the next iterate (``goal``).
    """

    objective: float
    merit: float
    gap: float
    gain: float
    goal: np.ndarray


@dataclass(eq=False)
class Descent:
    """Minimises ``c`` times the weighted loss outside ``held_out``, plus an L1 or L2 penalty.

    ``path`` holds the iterates; the last is a trial point until a pass accepts it. ``weights``
    is the best iterate so far, and ``objective`` is its objective value.
    """

    basis: Basis
    held_out: frozenset[int]
    loss: Loss
    penalty: str
    c: float
    fall_weight: float

    def __post_init__(self):
        self.restart(np.zeros(self.basis.size), width=1.0)

    @property
    def summary_bytes(self) -> int:
        return 8 * (self.basis.size + 2) ** 2

    @property
    def work(self) -> float:
        return self.basis.size

    @property
    def tolerance(self) -> float:
        return self.loss.tolerance

    def restart(self, start: np.ndarray, width: float) -> None:
        """Restart from ``start``. Points nearer the minimum need a smaller smoothing ``width``."""
        self.path, self.widths = [start], [width]
        self.weights, self.objective, self._merit, self.done = (
            start,
            math.inf,
            math.inf,
            False,
        )

    def summarize(self, block: TrainingBlock, rows: BasisExpansion) -> tuple:
        """Return a block's partial sums of the three totals, gradient and Hessian at the trial."""
        ((_, columns),) = rows.tiles(self.basis)
        totals, grads, curvatures = self._row_terms(
            self._iterates() @ columns.T, block.labels
        )
        weighted = columns * np.sqrt(curvatures)[:, None]
        return (
            np.concatenate([totals, grads @ columns, (weighted.T @ weighted).ravel()]),
        )

    @staticmethod
    def summarize_many(
        descents: Sequence["Descent"], block: TrainingBlock, rows: BasisExpansion
    ) -> Iterator:
        """Call ``summarize`` on each of several solvers that share a scaler and landmarks."""
        return (descent.summarize(block, rows) for descent in descents)

    def finish(self, total: tuple) -> tuple:
        """Evaluate the trial point and compute the Newton step from the sums over all rows."""
        point, size = self.path[-1], self.basis.size
        l2 = self.basis.norm() * (self.penalty == "l2")
        l1 = np.append(np.ones(size - 1), 0.0) * (self.penalty == "l1")
        (loss, smoothed, gap), gradient, hessian = np.split(total[0], [3, 3 + size])
        gradient = gradient + l2 @ point
        next_point = minimize_quadratic(
            hessian.reshape(size, size) + l2, gradient, point, l1
        )
        gain = gradient @ (point - next_point) + l1 @ (
            np.abs(point) - np.abs(next_point)
        )
        penalty = point @ l2 @ point / 2 + l1 @ np.abs(point)
        return tuple(
            TrialResult(loss + penalty, smoothed + penalty, gap, gain, next_point)
        )

    def advance(self, result: tuple) -> None:
        """Backtrack, stop or take the next step, based on the result of ``finish``."""
        objective, merit, gap, gain, next_point = result
        if objective <= self.objective:
            self.weights, self.objective = self.path[-1], float(objective)
        abs_tolerance = self.tolerance * self.objective
        if self._overshot(merit):
            self.path[-1] = (self.path[-2] + self.path[-1]) / 2
        elif gain + gap <= abs_tolerance:
            self.done = True
        else:
            # Shrink the smoothing width once its gap, rather than the step, limits convergence.
            # The gap is roughly quadratic in the width, so shrink only as far as needed.
            should_shrink = gap > max(gain, abs_tolerance / 2)
            shrink = (
                max((abs_tolerance / (4 * gap)) ** 0.5, _WIDTH_SHRINK)
                if should_shrink
                else 1.0
            )
            self._merit = merit
            self.path.append(next_point)
            self.widths.append(self.widths[-1] * shrink)

    def _overshot(self, merit: float) -> bool:
        allow_overshoot = not self.loss.is_smooth and len(self.path) < _OVERSHOOT_STEPS
        return not merit <= self._merit * (_MAX_OVERSHOOT if allow_overshoot else 1.0)

    def _iterates(self) -> np.ndarray:
        """Return the iterates at which the loss needs the margins evaluated."""
        return np.array(self.path[-1:] if self.loss.is_smooth else self.path)

    def _row_terms(
        self, margins: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return total loss, smoothed loss and gap, then per-row gradients and curvatures."""
        targets = 2.0 * labels - 1
        weights = self.c * np.where(labels, self.fall_weight, 1.0)
        terms = self.loss.terms(margins * targets, self.widths)
        totals = np.array(
            [weights @ terms.loss, weights @ terms.smoothed, weights @ terms.gap]
        )
        return totals, weights * targets * terms.slope, weights * terms.bend


def run_solvers(
    passes: TrainingPasses,
    descents: Sequence[Descent],
    on_done: Callable[[Descent], Iterable[Descent]] = lambda finished: (),
) -> None:
    """Run the solvers to convergence. As each finishes, start those that ``on_done`` returns."""
    for pass_number in range(1, MAX_PASSES + 1):
        _log.info("Pass %d: %d fits under way", pass_number, len(descents))
        for descent, result in zip(
            descents, passes.run(descents, _summarize_block, _merge_summaries)
        ):
            descent.advance(result)
        # Snapshot the flags first: ``on_done`` may restart solvers that finished in this pass.
        states = [(descent, descent.done) for descent in descents]
        descents = [
            d for prev, done in states for d in (on_done(prev) if done else [prev])
        ]
        if not descents:
            return
    raise ArithmeticError(
        f"{len(descents)} fits did not converge in {MAX_PASSES} passes."
    )


def _summarize_block(block: TrainingBlock, descents: list[Descent]) -> Iterator:
    expansion = BasisExpansion(block.x)
    for _, group in groupby(
        descents, lambda d: (id(d.basis.scaler), id(d.basis.landmarks))
    ):
        group = list(group)
        yield from group[0].summarize_many(group, block, expansion)


def _merge_summaries(one: tuple, other: tuple) -> tuple:
    """Merge two summaries, each an array of sums followed by any priority samples."""
    return one[0] + other[0], *map(priority.merge, one[1:], other[1:])
