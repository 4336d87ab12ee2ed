"""Parameter grids, cross-validation and nested calibration, for any detector family."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tiltwise.functions.metrics import Metric
from tiltwise.models.base import FINAL_FOLD, Detector, Fit, Fitted, TrainingSet
from tiltwise.models.margin import MarginModel
from tiltwise.models.stored import store_detector
from tiltwise.operators.calibration import calibrate, fit_sigmoids
from tiltwise.operators.evaluation import classification_report
from tiltwise.operators.splits import assign_ordered_folds, stratified_folds
from tiltwise.session import checkpoint, create_small_dataframe
from tiltwise.sources.workspace import Workspace

CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Folds:
    """``k`` stratified folds, shuffled with ``seed`` or in file name order if it is None."""

    k: int
    seed: int | None = None

    def assign(self, rows: DataFrame) -> DataFrame:
        if self.seed is None:
            return assign_ordered_folds(rows, self.k)
        return stratified_folds(rows, self.k, self.seed)


def parameter_grid(
    detector: Callable[..., Detector], **values: Iterable
) -> tuple[Detector, ...]:
    """Build a detector for every parameter combination; the last parameter varies fastest."""
    return tuple(
        detector(**dict(zip(values, params))) for params in product(*values.values())
    )


def log_space(first_exponent: float, last_exponent: float, n: int) -> list[float]:
    """Return ``n`` powers of ten with evenly spaced exponents, including both endpoints."""
    span = last_exponent - first_exponent
    return [10 ** (first_exponent + span * step / (n - 1)) for step in range(n)]


def cross_validation_fits(
    detectors: Sequence[Detector], folds: Iterable[int]
) -> list[Fit]:
    """Build a ``Fit`` per detector and held-out fold. Candidates are numbered from 1."""
    pairs = product(enumerate(detectors, 1), folds)
    return [Fit(detector, candidate, fold) for (candidate, detector), fold in pairs]


def score_folds(
    fitted: Fitted,
    with_train: bool = True,
    metric: Metric = "f2",
    rows: DataFrame | None = None,
) -> DataFrame:
    """Compute confusion counts and ``metric`` per candidate, fold and split.

    The split is 'train' or 'validation'. Predictions for ``rows`` (the training rows by default)
    are aggregated on the fly and never materialized. An empty fold scores 0.
    """
    rows = fitted.training.rows if rows is None else rows
    predictions = fitted.tally(rows, held_out_only=not with_train).selectExpr(
        "*", "IF(held_out, 'validation', 'train') AS split"
    )
    splits = ("train", "validation") if with_train else ("validation",)
    expected_groups = create_small_dataframe(
        predictions.sparkSession,
        ((fit.candidate, fit.fold, split) for fit in fitted.fits for split in splits),
        "candidate int, fold int, split string",
    )
    padded = predictions.unionByName(expected_groups, allowMissingColumns=True)
    return classification_report(
        padded, ["candidate", "fold", "split"], [metric], copies="n"
    )


class CalibratedDetector:
    """A sigmoid-calibrated margin detector, fitted on all rows and, if ``k > 1``, per outer fold.

    Each sigmoid is fitted on margins from an inner cross-validation over that model's training
    rows. ``folds_df`` is the output of ``stratified_folds``. The inner folds reuse its round-robin
    order, so they need no extra sort, and all inner and outer models are trained in the same
    passes. Outer ``fold_models`` from an earlier search are reused and warm-start the other fits.
    """

    def __init__(
        self,
        folds_df: DataFrame,
        features: Sequence[str],
        detector: Detector,
        k: int = 1,
        fold_models: Sequence[MarginModel] = (),
    ):
        # The round-robin assignment of outer and inner folds repeats every `period` rows.
        period = k * CALIBRATION_FOLDS
        self._rows = folds_df.withColumn("fold", expr(f"int(position % {period})"))
        # Candidate 0 is the outer fold's model; the others each also hold out one inner fold.
        fits = []
        for outer in [FINAL_FOLD, *(range(k) if k > 1 else ())]:
            train_folds = [fold for fold in range(period) if fold % k != outer]
            held_out = frozenset(range(period)).difference(train_folds)
            warm_start = fold_models[outer] if fold_models else None
            fits.append(
                Fit(
                    detector,
                    0,
                    outer,
                    held_out,
                    warm_start,
                    bool(warm_start) and outer != FINAL_FOLD,
                )
            )
            for inner in range(CALIBRATION_FOLDS):
                inner_held_out = held_out.union(train_folds[inner::CALIBRATION_FOLDS])
                fits.append(Fit(detector, inner + 1, outer, inner_held_out, warm_start))
        self._fitted = (
            TrainingSet(self._rows, features).require_both_classes().fit(fits)
        )
        predictions = self._fitted.predict(self._rows, held_out_only=True)
        self._unseen = checkpoint(
            predictions.where(f"candidate = 0 OR row_fold % {k} != fold")
        )
        self.inner_margins = self._unseen.where("candidate > 0").selectExpr(
            "fold", "candidate - 1 AS inner_fold", "recording_id", "label", "margin"
        )
        self._sigmoids = fit_sigmoids(
            self.inner_margins.withColumnRenamed("margin", "score"), ["fold"]
        )

    def out_of_fold(self) -> DataFrame:
        """Return calibrated predictions for each outer fold from the model that held it out."""
        return self._calibrated(self._unseen)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score new rows with every calibrated model."""
        return self._calibrated(self._fitted.predict(rows))

    def store(self, workspace: Workspace) -> None:
        """Save the model fitted on all rows, with its scaler and sigmoid, for ``score_stored``."""
        sigmoid = (
            self._sigmoids.where(f"fold = {FINAL_FOLD}")
            .select("slope", "shift")
            .first()
        )
        store_detector(self._fitted, workspace, tuple(sigmoid))

    def _calibrated(self, predictions: DataFrame) -> DataFrame:
        margins = predictions.where("candidate = 0").drop("probability")
        calibrated = calibrate(margins, self._sigmoids, ["fold"])
        return calibrated.withColumn("score", col("probability"))
