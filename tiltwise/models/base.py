"""Shared detector abstractions: training data, fit specifications and prediction schemas."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from tiltwise.functions.scalars import double
from tiltwise.operators.batches import to_matrix, repartition_if_small, vector
from tiltwise.operators.moments import Moments, grouped_moments
from tiltwise.operators.ordering import top_n_per_group
from tiltwise.schema import FEATURES
from tiltwise.session import broadcast_if_small, create_small_dataframe

# Sentinel fold IDs for a fit on the full training set and for rows with no assigned fold.
FINAL_FOLD = -1
_NO_FOLD = -2

PREDICTION_COUNTS_SCHEMA = "candidate int, fold int, row_fold int, held_out boolean, label int, prediction int, n bigint"


class MissingClassError(ValueError):
    """Raised when the training data does not contain both falls and non-falls."""


class Detector(ABC):
    """Base class for the hyperparameters of a fall detector."""

    @staticmethod
    @abstractmethod
    def fit_many(training: "TrainingSet", fits: Sequence["Fit"]) -> "Fitted":
        """Train multiple detectors of this model family in one batch."""


@dataclass(frozen=True)
class Fit:
    """Specification for training a detector on all rows outside the ``held_out`` folds.

    ``candidate`` and ``fold`` identify its predictions; by default only ``fold`` is held out.
    Margin-based detectors can warm-start from ``start``, a model trained on similar data. Set
    ``keeps_start`` if that model was trained on the same rows.
    """

    detector: Detector
    candidate: int = 1
    fold: int = FINAL_FOLD
    held_out: frozenset[int] = frozenset()
    start: Any = field(default=None, compare=False, repr=False)
    keeps_start: bool = False

    def __post_init__(self):
        object.__setattr__(self, "held_out", frozenset(self.held_out or [self.fold]))


def select_model_input(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select ``recording_id``, ``label``, ``row_fold`` and the feature vector ``x``."""
    return rows.selectExpr(
        "bigint(recording_id) AS recording_id",
        "int(label) AS label",
        f"int({_fold_expr(rows)}) AS row_fold",
        f"{vector(features)} AS x",
    )


def _fold_expr(rows: DataFrame) -> str:
    return "fold" if "fold" in rows.columns else str(_NO_FOLD)


class TrainingSet:
    """Labelled feature rows with no missing values, and their moments per fold and class.

    The rows are scanned several times, so they should come from a checkpoint or a table.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str] = FEATURES):
        self.rows = rows
        self.features = tuple(features)
        moments_by_key = grouped_moments(
            rows, features, f"2L * {_fold_expr(rows)} + label"
        )
        self._moments = {
            divmod(key, 2): moments for key, moments in moments_by_key.items()
        }
        self._unions, self._quantiles = {}, {}

    def count(
        self, held_out: frozenset[int] = frozenset(), label: int | None = None
    ) -> int:
        return sum(moments.count for moments in self._parts(held_out, label))

    def moments(
        self, held_out: frozenset[int] = frozenset(), label: int | None = None
    ) -> Moments | None:
        """Return the moments of the rows outside the ``held_out`` folds, or None if empty."""
        if (held_out, label) not in self._unions:
            self._unions[held_out, label] = Moments.union(self._parts(held_out, label))
        return self._unions[held_out, label]

    def quantiles(self, n_points: int) -> pa.Table:
        """Return approximate quantiles per ``row_fold``, ``label`` and ``feature``.

        ``points`` holds the evenly spaced quantiles and ``n`` the row count. They come from a
        sketch of all rows, with a rank error of at most one eighth of their spacing.
        """
        if n_points not in self._quantiles:
            keys = ["row_fold", "label", "feature"]
            percentages = np.linspace(0, 1, n_points)
            percentages = expr(f"array({', '.join(map(double, percentages))})")
            quantiles_col = percentile_approx("value", percentages, 8 * n_points).alias(
                "points"
            )
            self._quantiles[n_points] = (
                repartition_if_small(self.vectors())
                .selectExpr("row_fold", "label", "posexplode(x) AS (feature, value)")
                .groupBy(*keys)
                .agg(F.count("*").alias("n"), quantiles_col)
                .toArrow()
                .sort_by([(key, "ascending") for key in keys])
            )
        return self._quantiles[n_points]

    def draw(
        self, n: int, fold_sets: Collection[frozenset[int]]
    ) -> dict[frozenset, np.ndarray]:
        """Sample up to ``n`` feature vectors outside each set of folds, interleaving the classes.

        Each row gets a hash-based sort key (``lot``), and the ``n`` lowest per fold and class are
        collected. Rows whose key is far too high to qualify are filtered out before the shuffle.
        """
        fractions_sql = ", ".join(
            f"{2 * fold + label}L, {double((2 * n + 64) / moments.count)}"
            for (fold, label), moments in self._moments.items()
        )
        df = self.vectors().selectExpr(
            "*", "xxhash64('draw', recording_id) / pow(2, 64) AS lot"
        )
        df = df.where(f"lot + 0.5 < map({fractions_sql})[2L * row_fold + label]")
        pool = (
            top_n_per_group(df, ["row_fold", "label"], "lot", n)
            .toArrow()
            .sort_by("lot")
        )
        x = to_matrix(pool["x"])
        folds = pool["row_fold"].to_numpy()
        samples = {}
        for held_out in fold_sets:
            train_mask = ~np.isin(folds, [*held_out])
            is_fall = pool["label"].to_numpy()[train_mask] == 1
            rank_in_class = np.where(is_fall, is_fall.cumsum(), (~is_fall).cumsum())
            samples[held_out] = x[train_mask][
                np.argsort(rank_in_class, kind="stable")[:n]
            ]
        return samples

    def vectors(self) -> DataFrame:
        return select_model_input(self.rows, self.features)

    def folds(self) -> list[int]:
        return sorted({fold for fold, _ in self._moments})

    def has_both_classes(self, held_out: frozenset[int] = frozenset()) -> bool:
        return self.count(held_out, 0) > 0 and self.count(held_out, 1) > 0

    def require_both_classes(self) -> "TrainingSet":
        if not self.has_both_classes():
            raise MissingClassError(
                "The training rows lack a class: they hold "
                f"{self.count(label=1)} falls and {self.count(label=0)} other movements."
            )
        return self

    def fit(self, fits: Sequence[Fit]) -> "Fitted":
        """Train the given fits, which must all belong to the same model family."""
        trainers = {fit.detector.fit_many for fit in fits}
        if len(trainers) != 1:
            raise ValueError("Fits that are trained together must be of one family.")
        if not all(self.count(fit.held_out) for fit in fits):
            raise MissingClassError(
                "The training rows lack a class: a fit has no rows at all."
            )
        return trainers.pop()(self, fits)

    def _parts(self, held_out: frozenset[int], label: int | None) -> list[Moments]:
        return [
            moments
            for (fold, group_label), moments in self._moments.items()
            if fold not in held_out and label in (None, group_label)
        ]


class Fitted(ABC):
    """Base class for the trained models of a batch of fits."""

    def __init__(self, training: TrainingSet, fits: Sequence[Fit]):
        self.training = training
        self.fits = list(fits)

    def predict(self, rows: DataFrame, held_out_only: bool = False) -> DataFrame:
        """Score materialised rows with every model, optionally only on its held-out folds.

        The result has the fit's ``candidate`` and ``fold``; the row's ``recording_id``, ``label``
        and ``row_fold``; whether that fold was ``held_out``; and ``score`` and ``prediction``.
        Model families add ``margin``, ``probability`` or both. ``score`` is the probability if
        available, otherwise the margin.
        """
        return self._predict(
            repartition_if_small(select_model_input(rows, self.training.features)),
            held_out_only,
        )

    def tally(self, rows: DataFrame, held_out_only: bool = False) -> DataFrame:
        """Return class prediction counts, where each row represents ``n`` identical outcomes."""
        counts = self._tally(
            repartition_if_small(select_model_input(rows, self.training.features)),
            held_out_only,
        )
        return counts[
            "candidate", "fold", "row_fold", "held_out", "label", "prediction", "n"
        ]

    def _tally(self, rows: DataFrame, held_out_only: bool) -> DataFrame:
        """Return one row per prediction with ``n = 1``.

        Families that apply hundreds of models per row override this to aggregate within tasks.
        """
        return self._predict(rows, held_out_only).selectExpr("*", "1L AS n")

    @abstractmethod
    def _predict(self, rows: DataFrame, held_out_only: bool) -> DataFrame:
        """Implement ``predict`` for rows returned by ``select_model_input``."""

    def _tagged(
        self,
        output_df: DataFrame,
        join_keys: list[str],
        schema: str,
        fit_values: Sequence[tuple],
    ) -> DataFrame:
        """Join model outputs to fit metadata, given one tuple matching ``schema`` per fit."""
        metadata_df = create_small_dataframe(
            output_df.sparkSession,
            (
                (*values, fit.candidate, fit.fold, [*fit.held_out])
                for values, fit in zip(fit_values, self.fits)
            ),
            f"{schema}, candidate int, fold int, held_out_folds array<int>",
        )
        joined_df = output_df.join(
            broadcast_if_small(metadata_df, len(self.fits)), join_keys
        )
        flagged_df = joined_df.selectExpr(
            "*", "array_contains(held_out_folds, row_fold) AS held_out"
        )
        return flagged_df.drop("held_out_folds", *join_keys)
