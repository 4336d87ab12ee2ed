"""RBF support vector machines that add landmarks until they are close to the exact solution.

The exact SVM is a kernel expansion over its support vectors; this one expands over *landmarks*.
The loss covers every row, but the tasks that scan rows are matrix-free: their cost is linear in the
number of landmarks, and they return a few vectors and their part of two bounded-size samples.

- The *curvature sample* preconditions the Newton step (as in Rudi, Carratino and Rosasco, 2017).
  If too many rows have curvature for the sample to represent, further passes refine the step with
  conjugate directions, using exact Hessian-vector products.
- The *support vector sample* estimates the gap to the exact SVM's objective. While that gap is too
  large, the rows whose kernels the landmarks approximate worst are added as landmarks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tiltwise.models import priority
from tiltwise.models.basis import BasisExpansion
from tiltwise.models.losses import CONVERGED_SMOOTHING_WIDTH
from tiltwise.models.newton import WARM_WIDTH, Descent, TrialResult
from tiltwise.models.passes import TrainingBlock, splitmix64

# Smoothing width for resuming a fit after a small change to its hyperparameters or landmarks.
_NEAR_MARGIN_WIDTH = 0.04
# New landmarks are evaluated once the fit is this close to the minimum they allow, or sooner.
_COARSE_TOLERANCE = 0.03
# The final optimisation error is this many times smaller than the kernel approximation error.
_TIGHTENING_FACTOR = 5
# The gap bound tightens below this many landmarks (cheap to add) and this many rows per class (each
# row then affects the score). For interpolated fits, the row threshold is divided by the slack.
_CHEAP_LANDMARKS = 512
_AMPLE_CLASS = 1024
_BLEND_SLACK = 8
# New landmarks target a gap this many times smaller than the bound. Their count at most doubles
# per round, unless they are still cheap and the gap exceeds the bound by this factor.
_SPARE_FACTOR = 20

# Rows with curvature below this (the penalty's is 1) can be subsampled without degrading a step.
_LOW_MASS_THRESHOLD = 0.2
_BENDING_PER_LANDMARK = 8
_PRESSING_PER_LANDMARK = 2
_LEAST_SAMPLE = 512
# A step is refined until another direction would add less than this fraction of its gain.
_FORCING, _MAX_DIRECTIONS = 0.1, 6
# Once a sampled step proves accurate without refinement, skip the check for this many steps.
_TRUSTED_STEPS = 6

# Each fit adds a fixed overhead per chunk of rows, so the chunk size grows with the number of fits.
_ROWS_PER_FIT, _LONGEST_RUN = 96, 1024

# Kernel residuals below the first value are rounding error. The second is the full margin width,
# which caps how far a row's own kernel needs to move it.
_SPANNED, _MARGIN = 1e-7, 2.0
_WHITENED_AT_ONCE = 256


@dataclass(eq=False)
class RadialDescent(Descent):
    """Adds landmarks, up to ``max_landmarks``, while ``gain_left`` exceeds ``max_gain_left``.

    ``gain_left`` is the estimated relative gap between this objective and the exact SVM's. With
    ``is_pooled`` set, the fit stores its proposed landmarks in ``wants`` and pauses until ``grow``.
    """

    n_rows: int
    max_landmarks: int
    max_gain_left: float
    n_in_rarer_class: int = _AMPLE_CLASS

    def __post_init__(self):
        super().__post_init__()
        self.gain_left, self._has_grown, self._is_judged = 0.0, True, False
        self._directions, self._n_trusted, self._is_blend = [], 0, False
        self._volumes = (self.c * self.n_rows / 2,) * 2
        self.is_pooled, self.wants = False, ()

    @property
    def summary_bytes(self) -> int:
        n_sampled = sum(min(n, self.n_rows) for n in self._sample_sizes())
        return 8 * (self.basis.landmarks.shape[1] + 2) * n_sampled

    @property
    def work(self) -> float:
        return super().work * (3 + self.basis.size / _CHEAP_LANDMARKS)

    @property
    def tolerance(self) -> float:
        if self._has_grown:
            return max(self.gain_left / _TIGHTENING_FACTOR, _COARSE_TOLERANCE)
        blend_bound = self.max_gain_left * min(
            _BLEND_SLACK * self.n_in_rarer_class / _AMPLE_CLASS, 1
        )
        gap_bound = blend_bound if self._is_blend else self._allowed
        target = max(self.gain_left, gap_bound) / _TIGHTENING_FACTOR
        return min(max(target, self.loss.tolerance), _COARSE_TOLERANCE)

    def start_from(self, other: "RadialDescent") -> None:
        """Warm-start from a finished, harder-to-approximate fit, keeping its landmarks fixed."""
        self.basis = replace(other.basis, gamma=self.basis.gamma)
        self.max_landmarks, self._volumes = len(other.basis.landmarks), other._volumes
        self.gain_left, self._has_grown = other.gain_left, False
        self.restart(other.weights, _NEAR_MARGIN_WIDTH)

    def start_between(
        self, high: "RadialDescent", low: "RadialDescent", fraction: float
    ) -> None:
        """Warm-start by interpolating between two fits, whose landmarks need no re-evaluation."""
        self.start_from(high)
        self.gain_left = max(high.gain_left, low.gain_left)
        self._is_judged = self._is_blend = True
        self.restart(
            high.weights + fraction * (low.weights - high.weights),
            CONVERGED_SMOOTHING_WIDTH,
        )

    def grow(self, landmarks: np.ndarray) -> None:
        """Resume with ``landmarks``, which must have the current landmarks as a prefix."""
        new_weights = np.zeros(len(landmarks) - len(self.basis.landmarks))
        self.basis, self.wants = replace(self.basis, landmarks=landmarks), ()
        width = min(max(_NEAR_MARGIN_WIDTH, self.gain_left), WARM_WIDTH)
        self.restart(np.insert(self.path[-1], -1, new_weights), width)

    def summarize(self, block: TrainingBlock, rows: BasisExpansion) -> tuple:
        """Return totals, gradient, curvature-weighted row sum, Hessian products and two samples."""
        return next(self.summarize_many([self], block, rows))

    @staticmethod
    def summarize_many(
        descents: Sequence["RadialDescent"], block: TrainingBlock, rows: BasisExpansion
    ) -> Iterator[tuple]:
        """Summarise several fits, computing distances once and kernel values once per gamma."""
        basis, by_gamma = descents[0].basis, {}
        for descent in descents:
            by_gamma.setdefault(descent.basis.gamma, []).append(descent)
        sums = {gamma: _KernelSums(group, block) for gamma, group in by_gamma.items()}
        min_rows = min(_ROWS_PER_FIT * len(descents), _LONGEST_RUN)
        for row_slice, gamma, columns in rows.runs(basis, by_gamma, min_rows):
            sums[gamma].add(row_slice, columns)
        uniforms = ((splitmix64(block.ids, basis.size) >> np.uint64(12)) + 0.5) / 2**52
        return (
            sums[descent.basis.gamma].summary(descent, uniforms) for descent in descents
        )

    def finish(self, total: tuple) -> tuple:
        """Return the trial result, sample volumes, and any new direction or landmark check."""
        sums, curvature_sample, support_sample = total
        (loss, smoothed, gap), sums = sums[:3], sums[3:].reshape(-1, self.basis.size)
        point, norm = self.path[-1], self.basis.norm()
        gradient = sums[0] + norm @ point
        penalty = point @ norm @ point / 2

        directions = np.reshape(self._directions, (-1, len(point)))
        hessian_products = sums[2:] + directions @ norm
        step_sizes = np.linalg.lstsq(
            directions @ hessian_products.T, -directions @ gradient
        )[0]
        step = step_sizes @ directions
        residual = gradient + step_sizes @ hessian_products
        correction = -np.linalg.solve(
            self._preconditioner(curvature_sample, sums[1], norm), residual
        )
        step_gain = -gradient @ step
        extra_gain = -residual @ correction
        next_point = point + step + correction
        trial = TrialResult(
            loss + penalty, smoothed + penalty, gap, step_gain + extra_gain, next_point
        )

        direction = landmark_check = None
        if trial.gain + gap <= self.tolerance * trial.objective:
            landmark_check = (
                None
                if self._is_judged
                else self._verdict(support_sample, norm, trial.objective)
            )
        elif curvature_sample[1] > _LOW_MASS_THRESHOLD and not (
            self._n_trusted or self._overshot(trial.merit)
        ):
            if (
                extra_gain > max(_FORCING * step_gain, 0)
                and len(directions) < _MAX_DIRECTIONS
            ):
                direction = correction / extra_gain**0.5
        return (
            tuple(trial),
            tuple(map(priority.volume, total[1:])),
            direction,
            landmark_check,
        )

    def advance(self, result: tuple) -> None:
        trial, self._volumes, direction, landmark_check = result
        if direction is not None:
            self._directions.append(direction)
            return
        was_accurate, self._directions = len(self._directions) == 1, []
        self._n_trusted = (
            _TRUSTED_STEPS if was_accurate else max(self._n_trusted - 1, 0)
        )
        if landmark_check:
            self.gain_left, new_landmarks = landmark_check
            self._has_grown = len(new_landmarks) > 0
            if self._has_grown:
                if self.is_pooled:
                    self.wants, self.done = new_landmarks, True
                else:
                    self.grow(self.basis.with_landmarks(new_landmarks).landmarks)
                return
            # Only a borderline gap is re-evaluated once the fit is closer to its minimum.
            self._is_judged = not self._allowed / 2 < self.gain_left <= self._allowed
        super().advance(trial)

    @property
    def _allowed(self) -> float:
        cost = min(len(self.basis.landmarks) / _CHEAP_LANDMARKS, 1)
        return self.max_gain_left * cost * min(self.n_in_rarer_class / _AMPLE_CLASS, 1)

    def _sample_sizes(self) -> tuple[int, int]:
        per_landmark = (_BENDING_PER_LANDMARK, _PRESSING_PER_LANDMARK)
        return tuple(_LEAST_SAMPLE + n * self.basis.size for n in per_landmark)

    def _preconditioner(
        self,
        curvature_sample: priority.PrioritySample,
        row_sum: np.ndarray,
        norm: np.ndarray,
    ) -> np.ndarray:
        """Approximate the Hessian from the exact weighted row mean and the sampled covariance."""
        (x, curvatures, inv_probs), mean = (
            priority.members(curvature_sample),
            row_sum / row_sum[-1],
        )
        hessian = norm + np.outer(row_sum, mean)
        scales = np.sqrt(curvatures * inv_probs)[:, None]
        for row_slice, columns in BasisExpansion(x).tiles(
            self.basis, least_rows=self.basis.size
        ):
            columns -= mean
            columns *= scales[row_slice]
            hessian += columns.T @ columns
        return hessian

    def _verdict(
        self,
        support_sample: priority.PrioritySample,
        norm: np.ndarray,
        objective: float,
    ) -> tuple:
        """Return the estimated relative gap to the exact SVM and the rows to add as landmarks.

        The exact minimum is lower by at most half the squared norm of the dual solution's component
        outside the landmarks' span. This duality gap is estimated from the sample, assuming the
        rows a sampled row represents are halfway between independent of it and identical to it.
        """
        x, duals, inv_probs = priority.members(support_sample)
        projected = np.empty((len(x), len(self.basis.landmarks)))
        for row_slice, columns in BasisExpansion(x).tiles(self.basis):
            projected[row_slice] = columns[:, :-1]
        _whiten(projected, np.linalg.cholesky(norm[:-1, :-1]))
        residual_diag = np.maximum(
            1 - np.einsum("ij,ij->i", projected, projected), _SPANNED
        )
        coefs = duals.clip(-_MARGIN / residual_diag, _MARGIN / residual_diag) * np.sqrt(
            inv_probs
        )
        sample_basis = replace(self.basis, landmarks=self.basis.scaler.apply(x))
        errors = BasisExpansion(x).margins(
            sample_basis, np.append(coefs, 0)
        ) - projected @ (coefs @ projected)
        coherence = np.sqrt(np.average(inv_probs, weights=duals**2)) if len(x) else 0
        gain_left = float(np.clip(coherence * coefs @ errors / (2 * objective), 0, 1))

        n_landmarks = len(self.basis.landmarks)
        if gain_left <= self._allowed or n_landmarks >= self.max_landmarks:
            return gain_left, x[:0]
        # Randomise the ranking so a cluster of similar rows cannot fill every landmark slot.
        gains = np.abs(duals * inv_probs**0.5 * errors) * (residual_diag > _SPANNED)
        order = np.argsort(
            -gains / np.random.default_rng(n_landmarks).random(len(x)) ** 0.5
        )
        remaining_gap = (
            coherence * np.cumsum(gains[order][::-1])[::-1] / (2 * objective)
        )
        grow_fast = (
            gain_left > _SPARE_FACTOR * self._allowed
            and 4 * n_landmarks <= _CHEAP_LANDMARKS
        )
        max_new = (
            min(self.max_landmarks, (4 if grow_fast else 2) * n_landmarks) - n_landmarks
        )
        return gain_left, np.unique(
            x[order[remaining_gap > self._allowed / _SPARE_FACTOR][:max_new]], axis=0
        )


class _KernelSums:
    """Accumulates a block's sums for fits that share kernel columns, using two matrix products."""

    def __init__(self, descents: list[RadialDescent], block: TrainingBlock):
        self._descents, self._block = descents, block
        vectors = [[*descent._iterates(), *descent._directions] for descent in descents]
        self._probes = np.vstack(vectors)
        self._probe_ends = np.cumsum([*map(len, vectors)])
        self._sum_ends = np.cumsum(
            [2 + len(descent._directions) for descent in descents]
        )
        self._sums = np.zeros((self._sum_ends[-1], self._probes.shape[1]))
        self._totals = np.zeros((len(descents), 3))
        self._pulls, self._masses = np.empty((2, len(descents), len(block.ids)))

    def add(self, rows: slice, columns: np.ndarray) -> None:
        products = np.split(self._probes @ columns.T, self._probe_ends)
        factors = []
        for index, descent in enumerate(self._descents):
            n_iterates = len(products[index]) - len(descent._directions)
            margins = products[index][:n_iterates]
            slopes = products[index][n_iterates:]
            totals, grads, curvatures = descent._row_terms(
                margins, self._block.labels[rows]
            )
            self._totals[index] += totals
            self._pulls[index, rows], self._masses[index, rows] = grads, curvatures
            factors += [grads, curvatures, slopes * curvatures]
        self._sums += np.vstack(factors) @ columns

    def summary(self, descent: RadialDescent, uniforms: np.ndarray) -> tuple:
        index = self._descents.index(descent)
        weights = self._masses[index], self._pulls[index]
        specs = zip(
            weights, descent._sample_sizes(), descent._volumes, (_LOW_MASS_THRESHOLD, 0)
        )
        samples = (
            priority.draw(
                self._block.x,
                row_weights,
                uniforms,
                n,
                max(volume / (2 * n), min_floor),
            )
            for row_weights, n, volume, min_floor in specs
        )
        return (
            np.append(self._totals[index], np.split(self._sums, self._sum_ends)[index]),
            *samples,
        )


def _whiten(columns: np.ndarray, lower: np.ndarray) -> None:
    """Multiply ``columns`` in place by the inverse of ``lower.T``, by forward substitution."""
    for start in range(0, len(lower), _WHITENED_AT_ONCE):
        col_slice = slice(start, start + _WHITENED_AT_ONCE)
        residual = (
            columns[:, col_slice] - columns[:, :start] @ lower[col_slice, :start].T
        )
        columns[:, col_slice] = residual @ np.linalg.inv(lower[col_slice, col_slice]).T
