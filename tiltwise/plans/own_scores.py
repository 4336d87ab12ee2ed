"""Model selection across detector families using custom scorers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, expr, when

from tiltwise.functions.metrics import (
    CONFUSION_COLUMNS,
    Metric,
    metric_column,
    safe_divide,
)
from tiltwise.models.base import Detector, Fit, Fitted, TrainingSet
from tiltwise.models.selection import Folds, cross_validation_fits, score_folds
from tiltwise.operators.evaluation import (
    SCORE_DECIMALS,
    ranking_sort_keys,
    apply_scorers,
    classification_report,
)
from tiltwise.plans.inputs import Design
from tiltwise.plans.presets import ORDERED_FOLDS, STANDARD_DETECTORS
from tiltwise.schema import FALL_WEIGHT
from tiltwise.session import run_in_parallel, create_small_dataframe, union_all
from tiltwise.sources.workspace import Workspace

# Families that support class weights, and the cost of a false negative relative to a false positive.
CLASS_WEIGHTED_FAMILIES = ("adaline", "logistic", "svm", "forest")
FALSE_NEGATIVE_COST = 20


def cost_saved(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Return the fraction of the worst-case misclassification cost that is avoided."""
    return safe_divide(
        FALSE_NEGATIVE_COST * tp + tn, FALSE_NEGATIVE_COST * (tp + fn) + fp + tn
    )


def threat(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Return the threat score (critical success index): TP / (TP + FP + FN)."""
    return safe_divide(tp, tp + fp + fn)


COST_SCORERS = {"cost_saved": cost_saved, "threat": threat}


def cost_sensitive_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorers: Mapping[str, Metric] = COST_SCORERS,
) -> DataFrame:
    """Select the best detector family and fall weight per scorer, and evaluate on the test split.

    The scorers default to ``cost_saved`` and ``threat``. Writes ``fold_scores``, the selected
    models' ``test_predictions``, and ``candidates``. Returns the ``candidates`` table.
    """
    param_grid = list(product(CLASS_WEIGHTED_FAMILIES, (1.0, FALL_WEIGHT)))
    candidate_rows = [
        (candidate_id, *params) for candidate_id, params in enumerate(param_grid, 1)
    ]
    detectors = [
        replace(STANDARD_DETECTORS[family], fall_weight=weight)
        for family, weight in param_grid
    ]
    design = Design.from_samples(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    results = search_by_scores(design, detectors, scorers, ORDERED_FOLDS, workspace)
    candidates = create_small_dataframe(
        spark, candidate_rows, "candidate int, family string, fall_weight double"
    )
    columns = (
        "scorer",
        *candidates.columns,
        *results.drop("scorer", "candidate").columns,
    )
    return workspace.write(
        "candidates", results.join(candidates, "candidate").select(*columns)
    )


def search_by_scores(
    design: Design,
    detectors: Sequence[Detector],
    scorers: Mapping[str, Metric],
    folds: Folds,
    workspace: Workspace,
) -> DataFrame:
    """Cross-validate detectors and return the mean ``cv_score`` per ``scorer`` and ``candidate``.

    Each scorer's top candidate (the first on ties) is flagged ``is_best``, refitted on the full
    training split and reported with its test confusion counts and ``test_score``. Scores are derived
    from confusion counts, so each model is trained and applied once for any number of scorers.
    """
    spark = workspace.spark
    keys = ["scorer", "candidate"]
    training_set = TrainingSet(folds.assign(design.train)).require_both_classes()
    fits = cross_validation_fits(detectors, range(folds.k))
    counts = _fit_and_apply_by_family(
        training_set, fits, partial(score_folds, with_train=False)
    )
    scores = apply_scorers(
        counts.select("candidate", "fold", *CONFUSION_COLUMNS), scorers
    )
    cv_scores = (
        workspace.write("fold_scores", scores)
        .groupBy(keys)
        .agg(F.round(avg("score"), SCORE_DECIMALS).alias("cv_score"))
    )
    best_candidate_expr = expr(
        f"min_by(candidate, ({ranking_sort_keys('cv_score', 'candidate')}))"
    )
    best_by_scorer = cv_scores.groupBy("scorer").agg(best_candidate_expr).collect()

    refits = [
        Fit(detectors[candidate - 1], candidate)
        for candidate in sorted(set(dict(best_by_scorer).values()))
    ]
    predictions = _fit_and_apply_by_family(
        training_set, refits, lambda fitted: fitted.predict(design.test)
    )
    best_by_scorer = create_small_dataframe(
        spark, best_by_scorer, "scorer string, candidate int"
    )
    columns = [*keys, "recording_id", "label", "score", "prediction"]
    predictions = predictions.join(broadcast(best_by_scorer), "candidate").select(
        columns
    )
    saved_predictions = workspace.write("test_predictions", predictions)
    test_counts = classification_report(
        union_all([saved_predictions, best_by_scorer]), keys, metrics=()
    )
    test_score_expr = coalesce(
        *(
            when(col("scorer") == name, metric_column(metric))
            for name, metric in scorers.items()
        )
    )
    return cv_scores.join(
        test_counts.withColumn("test_score", test_score_expr), keys, "left"
    ).selectExpr(
        *keys,
        "cv_score",
        "tp IS NOT NULL AS is_best",
        f"{training_set.count()}L AS n_train",
        f"{design.test.count()}L AS n_test",
        *CONFUSION_COLUMNS,
        "test_score",
    )


def _fit_and_apply_by_family(
    training_set: TrainingSet,
    fits: Sequence[Fit],
    apply_fn: Callable[[Fitted], DataFrame],
) -> DataFrame:
    """Train fits in per-family batches to share data passes, and union the ``apply_fn`` results."""
    fits_by_family = {}
    for fit in fits:
        fits_by_family.setdefault(fit.detector.fit_many, []).append(fit)
    tasks = [
        partial(training_set.fit, family_fits)
        for family_fits in fits_by_family.values()
    ]
    return union_all(
        map(apply_fn, run_in_parallel(training_set.rows.sparkSession, tasks))
    )
