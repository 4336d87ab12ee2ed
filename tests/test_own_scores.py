"""Test grid searches and curves with custom scorers, and the learning curve over subjects."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import try_divide

from tests import brute_force
from tests.helpers import frame, run_sql, to_features_and_labels
from tiltwise.functions.metrics import safe_divide
from tiltwise.models.margin import Adaline
from tiltwise.models.selection import Folds, parameter_grid
from tiltwise.plans import own_scores
from tiltwise.plans.features_sql import ORDERED_FOLDS_SQL
from tiltwise.plans.inputs import Design
from tiltwise.plans.presets import STANDARD_DETECTORS
from tiltwise.sources.workspace import Workspace

CUSTOM_METRICS = {
    "cost_saved": lambda tp, fp, fn, tn: (20 * tp + tn) / (20 * (tp + fn) + fp + tn),
    "threat": lambda tp, fp, fn, tn: tp / (tp + fp + fn),
}
FALL_WEIGHT_GRID = parameter_grid(
    Adaline, penalty=["l2"], alpha=[0.1], fall_weight=[10, 0.5]
)


def counts(labels, predictions) -> tuple[int, ...]:
    confusion_cells = ((1, 1), (0, 1), (1, 0), (0, 0))
    return tuple(
        int(np.sum((labels == y_true) & (predictions == y_pred)))
        for y_true, y_pred in confusion_cells
    )


def quiet(tp, fp, fn, tn):
    return safe_divide(tn, tn + fp)


def test_each_scorer_selects_and_evaluates_its_best_candidate(
    spark, medium_dir, medium, tmp_path
):
    results = frame(
        own_scores.cost_sensitive_search(spark, medium_dir, tmp_path), "candidate"
    )
    folds = frame(
        run_sql(medium_dir, ORDERED_FOLDS_SQL), "recording_id"
    ).fold.to_numpy()
    (x, labels), workspace = to_features_and_labels(medium.train), Workspace(
        spark, tmp_path
    )
    for (family, weight), group in results.groupby(["family", "fall_weight"]):
        detector, fold_counts = (
            replace(STANDARD_DETECTORS[family], fall_weight=weight),
            [],
        )
        for train_mask in (folds != fold for fold in range(10)):
            if family == "adaline":
                scores = brute_force.ridge_margins(
                    x[train_mask], labels[train_mask], x[~train_mask], 0.1, weight
                )
            else:
                scores = brute_force.reference_scores(
                    detector, x[train_mask], labels[train_mask], x[~train_mask]
                )
            fold_counts.append(counts(labels[~train_mask], scores > 0))
        expected_scores = [
            np.mean([CUSTOM_METRICS[scorer](*confusion) for confusion in fold_counts])
            for scorer in group.scorer
        ]
        assert np.abs(group.cv_score - expected_scores).max() < (
            1e-11 if family == "adaline" else 0.03
        )

    assert len(results) == 16 and workspace.read("fold_scores").count() == 160
    predictions_by_scorer = frame(workspace.read("test_predictions")).groupby("scorer")
    for scorer, group in results.groupby("scorer"):
        (best,), predictions = group[
            group.is_best
        ].itertuples(), predictions_by_scorer.get_group(scorer)
        assert best.Index == group.cv_score.idxmax() and set(predictions.candidate) == {
            best.candidate
        }
        assert (
            (best.n_train, best.n_test)
            == (len(x), len(predictions))
            == (len(x), len(medium.test))
        )
        assert (best.tp, best.fp, best.fn, best.tn) == counts(
            predictions.label, predictions.prediction
        )
        assert best.test_score == pytest.approx(
            CUSTOM_METRICS[scorer](best.tp, best.fp, best.fn, best.tn)
        )
        assert group[~group.is_best].loc[:, "tp":].isna().all(axis=None)


def test_ties_select_first_candidate_and_null_scores_default_to_zero(
    spark, small_dir, tmp_path
):
    design = Design(Design.from_samples(spark, small_dir).train)
    scorers = {
        "null's": lambda tp, *_: try_divide(tp, tp * 0),
        "quiet": quiet,
        "hits": "recall",
    }
    search_args = (
        design,
        FALL_WEIGHT_GRID,
        scorers,
        Folds(3),
        Workspace(spark, tmp_path),
    )
    best = frame(own_scores.search_by_scores(*search_args).where("is_best"), "scorer")
    assert best.candidate.tolist() == [1, 1, 2] and best.cv_score[1] == 0
    assert set(best.n_test) == set(best.tp) == set(best.test_score) == {0}
