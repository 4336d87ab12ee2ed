"""Cross-validation steps shared by hyperparameter searches and validation curves."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tiltwise.models.base import Fitted, TrainingSet
from tiltwise.models.margin import MarginDetector, is_radial
from tiltwise.models.selection import cross_validation_fits, score_folds
from tiltwise.plans.inputs import Design
from tiltwise.plans.presets import Grid
from tiltwise.session import run_in_parallel, create_small_dataframe
from tiltwise.sources.workspace import Workspace

_log = logging.getLogger(__name__)

# Hyperparameters not listed here default to int.
_PARAM_TYPES = {
    "penalty": "string",
    "kernel": "string",
    "alpha": "double",
    "c": "double",
    "gamma": "double",
    "ccp_alpha": "double",
    "fall_weight": "double",
}


def candidate_table(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return one row per ``candidate``, with its hyperparameters."""
    candidates = [pair for sweep in grid.sweeps for pair in enumerate(sweep)]
    rows = (
        (
            candidate_id,
            *(
                step if name == "step" else getattr(detector, name)
                for name in grid.settings
            ),
        )
        for candidate_id, (step, detector) in enumerate(candidates, 1)
    )
    params_ddl = ", ".join(
        f"{name} {_PARAM_TYPES.get(name, 'int')}" for name in grid.settings
    )
    return create_small_dataframe(spark, rows, f"candidate int, {params_ddl}")


def folded_training_set(design: Design, grid: Grid) -> TrainingSet:
    """Return the training set with the grid's folds assigned.

    Margin detectors require both classes; only voting detectors support a single class.
    """
    training = TrainingSet(grid.folds.assign(design.train), grid.features)
    _log.info(
        "Training on %d rows with %d falls", training.count(), training.count(label=1)
    )
    if isinstance(grid.detectors[0], MarginDetector):
        training.require_both_classes()
    return training


def cross_validate(
    training: TrainingSet, grid: Grid, workspace: Workspace
) -> tuple[DataFrame, Fitted]:
    """Write the ``folds`` and ``fold_scores`` tables, and return the scores and fitted models.

    For RBF SVMs, also write ``kernel_fits``, which reports each model's approximation quality.
    """

    def write_scores() -> tuple[DataFrame, Fitted]:
        fitted = training.fit(
            cross_validation_fits(grid.detectors, range(grid.folds.k))
        )
        if any(map(is_radial, grid.detectors)):
            workspace.write("kernel_fits", fitted.kernel_fits().coalesce(1))
        scores = score_folds(fitted, grid.with_train_scores, grid.metric)
        return workspace.write("fold_scores", scores), fitted

    def write_fold_assignments() -> DataFrame:
        assignments = training.rows.select("recording_id", "file_name", "label", "fold")
        return workspace.write("folds", assignments)

    return run_in_parallel(workspace.spark, [write_scores, write_fold_assignments])[0]
