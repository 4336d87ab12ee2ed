"""Jobs that evaluate the predictions logged by earlier model searches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiltwise.functions.metrics import Metric
from tiltwise.operators.calibration import fit_sigmoids
from tiltwise.operators.evaluation import (
    ranking_sort_keys,
    apply_scorers,
    classification_report,
    confusion_counts,
    confusion_matrix,
    fold_scores,
    mcnemar_tests,
    summarize_folds,
)
from tiltwise.operators.ordering import first_row_per_group, top_n_per_group
from tiltwise.operators.roc import IS_SCORED, ThresholdSweep, approximate_auc
from tiltwise.plans.own_scores import COST_SCORERS
from tiltwise.session import broadcast_if_small, checkpoint
from tiltwise.sources.tables import read_table

FOLD_KEYS = ["candidate_id", "fold", "split"]

_IS_HELD_OUT = "split IN ('validation', 'test')"


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per candidate, fold and split."""
    return confusion_matrix(_read_predictions(spark, data_dir), FOLD_KEYS)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy, precision, recall, F-scores and Matthews correlation per candidate."""
    return classification_report(
        _read_predictions(spark, data_dir).where("split = 'test'"), ["candidate_id"]
    )


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's training and validation F2 mean and std across folds."""
    scores = fold_scores(
        _read_predictions(spark, data_dir).where("split != 'test'"), FOLD_KEYS
    )
    return summarize_folds(scores, ["candidate_id", "split"])


def best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each search's best candidate by mean validation F2 and report its test F2.

    Candidates that never ran or have a failed fold are excluded.
    """
    cv_scores = fold_score_summary(spark, data_dir).where(
        "split = 'validation' AND n_failed = 0"
    )
    eligible = read_table(spark, data_dir, "candidates").join(cv_scores, "candidate_id")
    eligible_counts = eligible.groupBy("search_name").agg(
        expr("int(count(*)) AS n_eligible")
    )
    best = first_row_per_group(
        eligible, ["search_name"], ranking_sort_keys("mean_f2", "candidate_id")
    )
    best_with_metrics = best.join(eligible_counts, "search_name").join(
        holdout_metrics(spark, data_dir), "candidate_id", "left"
    )
    return best_with_metrics.selectExpr(
        "search_name",
        "candidate_id",
        "params",
        "mean_f2 AS cv_f2",
        "n_eligible",
        "f2 AS test_f2",
    )


def best_candidates_by_score(
    spark: SparkSession, data_dir: str, scorers: Mapping[str, Metric] = COST_SCORERS
) -> DataFrame:
    """Select each logged search's best candidate by each of ``scorers`` instead of F2.

    No models are retrained. Candidates that never ran or have a failed fold are excluded.
    """
    counts = confusion_counts(
        _read_predictions(spark, data_dir).where("split = 'validation'"), FOLD_KEYS
    )
    cv_scores = (
        apply_scorers(counts, scorers)
        .groupBy("scorer", "candidate_id")
        .agg(expr("avg(score) AS cv_score"), expr("min(tp + fp + fn + tn) AS fewest"))
        .where("fewest > 0")
    )
    eligible = read_table(spark, data_dir, "candidates").join(cv_scores, "candidate_id")
    best = first_row_per_group(
        eligible,
        ["search_name", "scorer"],
        ranking_sort_keys("cv_score", "candidate_id"),
    )
    return best.select("search_name", "scorer", "candidate_id", "params", "cv_score")


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's ROC curve for every validation fold and for the test split."""
    return ThresholdSweep(
        _read_scores(spark, data_dir).where(_IS_HELD_OUT), FOLD_KEYS
    ).curve()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per candidate, fold and split."""
    return ThresholdSweep(_read_scores(spark, data_dir), FOLD_KEYS).auc()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per candidate and split from quantile sketches, pooling all folds."""
    return approximate_auc(_read_scores(spark, data_dir), ["candidate_id", "split"])


def best_f2_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each candidate's validation F2 and report its test F2."""
    scores = _read_scores(spark, data_dir).where(IS_SCORED)
    sweep = ThresholdSweep(scores.where("split = 'validation'"), ["candidate_id"])
    best = checkpoint(sweep.best_threshold("f2"))
    thresholds = broadcast_if_small(
        best.select("candidate_id", "threshold"), best.count()
    )
    test_predictions = (
        scores.where("split = 'test'")
        .join(thresholds, "candidate_id")
        .selectExpr("*", "int(score >= threshold) AS prediction")
    )
    test_metrics = classification_report(test_predictions, ["candidate_id"], ["f2"])
    return best.join(
        test_metrics.selectExpr("candidate_id", "f2 AS test_f2"), "candidate_id", "left"
    ).selectExpr(
        "candidate_id", "threshold", "f2 AS validation_f2", "tp", "fp", "fn", "test_f2"
    )


def calibrate_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid per candidate to calibrate its validation scores as fall probabilities."""
    return fit_sigmoids(
        _read_scores(spark, data_dir).where("split = 'validation'"), ["candidate_id"]
    )


def subject_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per candidate, held-out split and subject."""
    subjects = read_table(spark, data_dir, "recordings").select(
        "recording_id", "subject"
    )
    return classification_report(
        _read_valid_held_out_predictions(spark, data_dir).join(
            subjects, "recording_id"
        ),
        ["candidate_id", "split", "subject"],
        ["precision", "recall", "f2", "false_alarm_rate"],
    )


def hardest_recordings(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the ``n`` most frequently misclassified recordings of each class."""
    error_counts = (
        _read_valid_held_out_predictions(spark, data_dir)
        .groupBy("label", "recording_id")
        .agg(
            expr("count(*) AS n_scored"),
            expr("count_if(prediction != label) AS n_wrong"),
        )
        .where("n_wrong > 0")
        .join(read_table(spark, data_dir, "recordings"), "recording_id")
    )
    return top_n_per_group(
        error_counts, ["label"], "n_wrong DESC, n_scored, recording_id", n
    ).select(
        "label",
        "rank",
        "recording_id",
        "file_name",
        "activity",
        "subject",
        "n_scored",
        "n_wrong",
    )


def paired_candidate_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of candidates for a difference in recall or false alarm rate.

    McNemar's test is run per class on the test recordings that have predictions from both.
    ``better_candidate`` is set at the 5% significance level, uncorrected for multiple comparisons.
    """
    logged = read_table(spark, data_dir, "logged_predictions")
    test_predictions = logged.where(
        "split = 'test' AND label IS NOT NULL AND prediction IS NOT NULL"
    )
    return mcnemar_tests(test_predictions, ["fold", "recording_id"])


def _read_distinct_log(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read and deduplicate the log. Duplicates are exact copies, so ``distinct`` is sufficient."""
    logged = read_table(spark, data_dir, "logged_predictions")
    return logged.select(*FOLD_KEYS, "recording_id", "label", column).distinct()


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_distinct_log(spark, data_dir, "prediction")


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_distinct_log(spark, data_dir, "score")


def _read_valid_held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_predictions(spark, data_dir).where(
        f"{_IS_HELD_OUT} AND label + prediction IS NOT NULL"
    )
