"""Margin classifiers (Adaline, logistic regression, SVMs) that predict a fall when margin > 0.

Each fit standardises the features using its own training rows. Falls have target 1 and class
weight ``fall_weight``; non-falls have target -1 and weight 1. The intercept is never penalised.
"""

import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiltwise.functions.scalars import sigmoid
from tiltwise.models.base import Detector, Fit, Fitted, TrainingSet
from tiltwise.models.basis import Basis, BasisExpansion
from tiltwise.models.losses import HINGE, LOGISTIC, Loss
from tiltwise.models.newton import WARM_WIDTH, Descent
from tiltwise.models.passes import TrainingPasses
from tiltwise.models.paths import solve_with_warm_starts
from tiltwise.models.quadratic import minimize_quadratic
from tiltwise.models.radial import RadialDescent
from tiltwise.operators.batches import count_predictions, to_matrix
from tiltwise.operators.moments import Moments
from tiltwise.schema import FALL_WEIGHT
from tiltwise.session import create_small_dataframe

TERM_COLUMNS = "term string, center double, scale double, coefficient double"
N_LANDMARKS, MAX_GAIN_LEFT = 4096, 0.02
_INITIAL_LANDMARKS = 128

# Finite substitute for the infinite margin that a fit diverges to on single-class data.
_SATURATED_MARGIN = 40.0

_MODELS_PER_BATCH = 32


class LandmarkLimitWarning(UserWarning):
    """An RBF SVM hit its landmark limit before getting within tolerance of the exact solution."""


@dataclass(frozen=True)
class MarginDetector(Detector):
    fall_weight: float = field(default=FALL_WEIGHT, kw_only=True)

    def __post_init__(self):
        if self.penalty not in ("l1", "l2"):
            raise ValueError(f"The penalty must be 'l1' or 'l2', not {self.penalty!r}.")

    @staticmethod
    def fit_many(training: TrainingSet, fits: Sequence[Fit]) -> "FittedMargins":
        return FittedMargins(training, fits)


@dataclass(frozen=True)
class Adaline(MarginDetector):
    """Minimises half the mean weighted squared error plus ``alpha`` times the penalty."""

    penalty: str
    alpha: float


@dataclass(frozen=True)
class Logistic(MarginDetector):
    """Minimises ``c`` times the total weighted log loss plus the penalty."""

    penalty: str
    c: float
    loss: ClassVar[Loss] = LOGISTIC


@dataclass(frozen=True)
class Svm(MarginDetector):
    """Minimises ``c`` times the total weighted hinge loss plus half the squared norm.

    Setting ``gamma`` selects an RBF kernel approximated with landmarks: initially a sample of each
    class, then the rows that affect the margin most. Landmarks are added until the estimated
    relative gap to the exact SVM's objective is at most ``max_gain_left``. A fit that reaches
    ``n_landmarks`` first emits a ``LandmarkLimitWarning``. The loss is computed over all rows.
    """

    c: float
    gamma: float | None = None
    n_landmarks: int = N_LANDMARKS
    max_gain_left: float = MAX_GAIN_LEFT
    penalty: ClassVar[str] = "l2"
    loss: ClassVar[Loss] = HINGE

    @property
    def kernel(self) -> str:
        return "linear" if self.gamma is None else "rbf"


@dataclass(frozen=True, eq=False)
class MarginModel:
    """Fitted weights for the columns of a basis (intercept last) and their objective value.

    ``gain_left`` is the estimated relative gap between that objective and the exact kernel's.
    """

    basis: Basis
    weights: np.ndarray
    objective: float
    gain_left: float = 0.0

    def terms(self, features: Sequence[str]) -> list[tuple]:
        """Return a linear model's terms as rows matching the ``TERM_COLUMNS`` schema."""
        scaler, (*coefficients, intercept) = self.basis.scaler, self.weights.tolist()
        rows = zip(
            features,
            scaler.center.tolist(),
            scaler.scale.tolist(),
            coefficients,
            strict=True,
        )
        return [*rows, ("intercept", None, None, intercept)]


def fit_adaline(
    detector: Adaline, basis: Basis, non_falls: Moments, falls: Moments
) -> MarginModel:
    """Solve Adaline exactly from the per-class moments, without scanning the data."""
    n_rows = non_falls.count + falls.count
    size = basis.size
    hessian = np.zeros((size, size))
    gradient = np.zeros(size)
    loss_at_zero = 0.0
    for moments, target, weight in (
        (non_falls, -1, 1.0),
        (falls, 1, detector.fall_weight),
    ):
        scaled = moments.scaled(basis.scaler)
        weighted_prior = weight * moments.count / n_rows
        mean = np.append(scaled.mean, 1.0)
        hessian += weighted_prior * np.outer(mean, mean)
        hessian[:-1, :-1] += scaled.scatter * (weight / n_rows)
        gradient -= weighted_prior * target * mean
        loss_at_zero += weighted_prior / 2
    reg_strength = detector.alpha * np.diag(basis.norm())
    hessian += np.diag(reg_strength) * (detector.penalty == "l2")
    l1 = reg_strength * (detector.penalty == "l1")
    weights = minimize_quadratic(hessian, gradient, np.zeros(size), l1)
    objective = (
        loss_at_zero
        + weights @ (gradient + hessian @ weights / 2)
        + l1 @ np.abs(weights)
    )
    return MarginModel(basis, weights, float(objective))


class FittedMargins(Fitted):
    """Fitted margin classifiers. ``models`` holds one ``MarginModel`` per fit."""

    def __init__(self, training: TrainingSet, fits: Sequence[Fit]):
        super().__init__(training, fits)
        self._sharing = _group_by_basis(training, self.fits)
        models, descents = {}, {}
        for index, basis in self._sharing:
            fit = self.fits[index]
            detector, held_out = fit.detector, fit.held_out
            if fit.keeps_start:
                models[index] = fit.start
            elif not training.has_both_classes(held_out):
                models[index] = _constant_model(
                    basis, is_fall=training.count(held_out, 1) > 0
                )
            elif isinstance(detector, Adaline):
                class_moments = (training.moments(held_out, label) for label in (0, 1))
                models[index] = fit_adaline(detector, basis, *class_moments)
            else:
                descents[index] = _build_solver(fit, basis, training)
        if descents:
            with TrainingPasses(training, len(descents)) as passes:
                solve_with_warm_starts(passes, list(descents.values()))
        for index, solved in descents.items():
            gain_left = getattr(solved, "gain_left", 0.0)
            models[index] = MarginModel(
                solved.basis, solved.weights, solved.objective, gain_left
            )
        self.models = [models[index] for index in range(len(self.fits))]
        if gaps := [
            gain_left for *_, gain_left, is_short in self._kernel_fits() if is_short
        ]:
            message = (
                f"{len(gaps)} of {len(self.fits)} fits ran out of landmarks with up to "
                f"{max(gaps):.0%} of their objective left to gain; raise n_landmarks for more."
            )
            warnings.warn(message, LandmarkLimitWarning)

    def kernel_fits(self) -> DataFrame:
        """Return each RBF fit's ``n_landmarks``, ``gain_left`` and ``is_short`` (bound not met)."""
        schema = "candidate int, fold int, n_landmarks int, gain_left double, is_short boolean"
        return create_small_dataframe(
            self.training.rows.sparkSession, self._kernel_fits(), schema
        )

    def _kernel_fits(self) -> Iterator[tuple]:
        for fit, model in zip(self.fits, self.models):
            if model.basis.landmarks is not None:
                is_short = model.gain_left > fit.detector.max_gain_left
                yield fit.candidate, fit.fold, model.basis.size - 1, model.gain_left, is_short

    def _scorer(self, held_out_only: bool) -> Callable:
        scorers = {}
        for index, _ in self._sharing:
            fold_filter = self.fits[index].held_out if held_out_only else None
            scorers.setdefault(fold_filter, []).append((index, self.models[index]))
        return partial(_compute_margins, scorers=scorers)

    def _tally(self, df: DataFrame, held_out_only: bool) -> DataFrame:
        counts_df = count_predictions(
            df,
            self._scorer(held_out_only),
            lambda batch: pc.greater(batch["margin"], 0),
            "label int, row_fold int, fit int",
        )
        return self._tagged(
            counts_df, ["fit"], "fit int", [(i,) for i in range(len(self.fits))]
        )

    def _predict(self, df: DataFrame, held_out_only: bool) -> DataFrame:
        margins_df = df.mapInArrow(
            self._scorer(held_out_only),
            "recording_id bigint, label int, row_fold int, fit int, margin double",
        )
        logistic_flags = [
            (i, isinstance(fit.detector, Logistic)) for i, fit in enumerate(self.fits)
        ]
        return (
            self._tagged(
                margins_df, ["fit"], "fit int, is_logistic boolean", logistic_flags
            )
            .selectExpr(
                "*", f"IF(is_logistic, {sigmoid('margin')}, NULL) AS probability"
            )
            .selectExpr(
                "*",
                "coalesce(probability, margin) AS score",
                "int(margin > 0) AS prediction",
            )
            .drop("is_logistic")
        )


def _constant_model(basis: Basis, is_fall: bool) -> MarginModel:
    intercept = _SATURATED_MARGIN if is_fall else -_SATURATED_MARGIN
    return MarginModel(basis, np.append(np.zeros(basis.size - 1), intercept), 0.0)


def _build_solver(fit: Fit, basis: Basis, training: TrainingSet) -> Descent:
    detector = fit.detector
    args = (
        basis,
        fit.held_out,
        detector.loss,
        detector.penalty,
        detector.c,
        detector.fall_weight,
    )
    if basis.landmarks is None:
        descent = Descent(*args)
    else:
        class_counts = [training.count(fit.held_out, label) for label in (0, 1)]
        limits = (detector.n_landmarks, detector.max_gain_left)
        descent = RadialDescent(*args, sum(class_counts), *limits, min(class_counts))
    # A single-class model has an objective of 0 and is not a useful warm start.
    if fit.start and fit.start.objective:
        descent.restart(fit.start.weights, WARM_WIDTH)
    return descent


def is_radial(detector: Detector) -> bool:
    return getattr(detector, "gamma", None) is not None


def _n_first_landmarks(detector: MarginDetector) -> int:
    """Return the initial landmark count, reserving at least 3/4 of the limit for adaptive picks."""
    return (
        min(_INITIAL_LANDMARKS, -(-detector.n_landmarks // 4))
        if is_radial(detector)
        else 0
    )


def _group_by_basis(training: TrainingSet, fits: list[Fit]) -> list[tuple[int, Basis]]:
    """Return each fit's index and initial basis, ordered so fits sharing a basis are adjacent."""
    groups = {}
    for index, fit in enumerate(fits):
        gamma = getattr(fit.detector, "gamma", None)
        n_landmarks = 0 if fit.start else _n_first_landmarks(fit.detector)
        groups.setdefault((fit.held_out, n_landmarks), {}).setdefault(gamma, []).append(
            index
        )
    max_landmarks = max(n_landmarks for _, n_landmarks in groups)
    samples = (
        training.draw(max_landmarks, {fit.held_out for fit in fits})
        if max_landmarks
        else {}
    )
    fit_bases = []
    for (held_out, n_landmarks), by_gamma in groups.items():
        scaler = training.moments(held_out).scaler()
        landmarks = (
            scaler.apply(samples[held_out][:n_landmarks]) if n_landmarks else None
        )
        for gamma, indexes in by_gamma.items():
            basis = Basis(scaler, landmarks, gamma)
            starts = ((index, fits[index].start) for index in indexes)
            fit_bases += [
                (i, start.basis.with_scaler(scaler) if start else basis)
                for i, start in starts
            ]
    return sorted(fit_bases, key=lambda pair: sorted(fits[pair[0]].held_out))


def _compute_margins(
    batches: Iterator[pa.RecordBatch], *, scorers: dict
) -> Iterator[pa.RecordBatch]:
    """Yield margins. ``scorers`` maps a set of folds (None for all) to (fit index, model) pairs."""
    for batch in batches:
        folds = batch["row_fold"].to_numpy()
        for fold_filter, models in scorers.items():
            rows = (
                batch
                if fold_filter is None
                else batch.filter(np.isin(folds, [*fold_filter]))
            )
            if not len(rows):
                continue
            expansion = BasisExpansion(to_matrix(rows["x"]))
            for group in batched(models, _MODELS_PER_BATCH):
                margins = [
                    expansion.margins(model.basis, model.weights) for _, model in group
                ]
                fit_ids = np.repeat([index for index, _ in group], len(rows)).astype(
                    np.int32
                )
                repeated = rows.drop_columns("x").take(
                    np.tile(np.arange(len(rows)), len(group))
                )
                tagged = repeated.append_column("fit", pa.array(fit_ids))
                yield tagged.append_column("margin", pa.array(np.concatenate(margins)))
