"""Confusion counts of hard predictions, and summaries of scores over folds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count,
    create_map,
    explode,
    expr,
    lit,
    struct,
)

from tiltwise.functions.metrics import (
    CONFUSION_COLUMNS,
    METRICS,
    REPORT_METRICS,
    Metric,
    metric_column,
)
from tiltwise.functions.scalars import safe_divide_sql

# True label and prediction of each cell of the confusion matrix.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Mean scores are rounded to this many decimals so that summation order cannot affect the ranking.
SCORE_DECIMALS = 12

# Chi-squared critical value for one degree of freedom at the 5% significance level.
_CHI_SQUARED_CRITICAL_VALUE = 3.841459


def confusion_counts(
    predictions: DataFrame, keys: Sequence[str], copies: str = "1"
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group.

    Rows with a null label or prediction are counted in ``n_ignored``. ``copies`` is a SQL
    expression for the number of predictions each row represents.
    """
    conditions = {
        cell: f"label = {y} AND prediction = {y_pred}"
        for cell, (y, y_pred) in _CONFUSION_CELLS.items()
    }
    conditions["n_ignored"] = "label IS NULL OR prediction IS NULL"
    count_exprs = (
        f"nvl(sum(IF({condition}, {copies}, 0)), 0) AS {name}"
        for name, condition in conditions.items()
    )
    return predictions.groupBy(*keys).agg(*map(expr, count_exprs))


def confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return four rows per group, one per (label, prediction) pair, including zero counts."""
    cells = ", ".join(
        f"{label}, {prediction}, {cell}"
        for cell, (label, prediction) in _CONFUSION_CELLS.items()
    )
    counts = confusion_counts(predictions, keys)
    return counts.selectExpr(*keys, f"stack(4, {cells}) AS (label, prediction, n)")


def classification_report(
    predictions: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric] = REPORT_METRICS,
    copies: str = "1",
) -> DataFrame:
    """Return the confusion counts and the given metrics per group."""
    counts = confusion_counts(predictions, keys, copies)
    return counts.select(*keys, *CONFUSION_COLUMNS, *map(metric_column, metrics))


def apply_scorers(counts: DataFrame, scorers: Mapping[str, Metric]) -> DataFrame:
    """Explode each row of confusion counts into one row per ``scorer``, with its ``score``."""
    map_args = (
        column
        for name, metric in scorers.items()
        for column in (lit(name), metric_column(metric))
    )
    return counts.select("*", explode(create_map(*map_args)).alias("scorer", "score"))


def fold_scores(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``confusion_counts`` plus ``f2``, which is null if a failed fit left no predictions."""
    counts = confusion_counts(predictions, keys)
    return counts.selectExpr(
        "*", f"IF(tp + fp + fn + tn > 0, {METRICS['f2']}, NULL) AS f2"
    )


def summarize_folds(
    scores: DataFrame, keys: Sequence[str], score: str = "f2"
) -> DataFrame:
    """Compute a score's unweighted mean, population standard deviation and mean +/- std over folds.

    These statistics are null if any fold failed.
    """
    is_complete = f"count({score}) = count(*)"
    mean_col = f"mean_{score}"
    std_col = f"std_{score}"
    summary = scores.groupBy(*keys).agg(
        expr("int(count(*)) AS n_folds"),
        expr(f"int(count(*) - count({score})) AS n_failed"),
        expr(f"IF({is_complete}, avg({score}), NULL) AS {mean_col}"),
        expr(f"IF({is_complete}, stddev_pop({score}), NULL) AS {std_col}"),
    )
    return summary.selectExpr(
        "*", f"{mean_col} - {std_col} AS lower", f"{mean_col} + {std_col} AS upper"
    )


def mean_by_split(
    scores: DataFrame, keys: Sequence[str], score: str = "f2", **splits: str
) -> DataFrame:
    """Compute the mean ``score`` per group and split; ``splits`` maps output columns to splits.

    Means are rounded so that values tied under ``ranking_sort_keys`` also display as equal.
    """
    mean_exprs = (
        f"round(avg({score}) FILTER (WHERE split = '{split}'), {SCORE_DECIMALS}) AS {name}"
        for name, split in splits.items()
    )
    return scores.groupBy(*keys).agg(*map(expr, mean_exprs))


def mcnemar_tests(predictions: DataFrame, case_keys: Sequence[str]) -> DataFrame:
    """Run McNemar's test per ``label`` and candidate pair, on the cases that both predicted.

    Cases are first aggregated by their pattern of correct and incorrect candidates, so pairs are
    generated once per pattern rather than once per case. Duplicate rows count once.
    """
    outcome = struct("candidate_id", expr("prediction = label AS is_right"))
    patterns = (
        predictions.groupBy(*case_keys, "label")
        .agg(array_sort(collect_set(outcome)).alias("pattern"))
        .groupBy("label", "pattern")
        .agg(count("*").alias("n"))
    )
    pairs = patterns.selectExpr("*", "posexplode(pattern) AS (place, a)").selectExpr(
        "label", "n", "a", "explode(slice(pattern, place + 2, size(pattern))) AS b"
    )
    cells = {
        "n_both": (1, 1),
        "n_only_a": (1, 0),
        "n_only_b": (0, 1),
        "n_neither": (0, 0),
    }
    candidate_cols = (
        col(f"{side}.candidate_id").alias(f"candidate_{side}") for side in "ab"
    )
    counts = pairs.groupBy(*candidate_cols, "label").agg(
        *(
            expr(
                f"sum(IF(int(a.is_right) = {a} AND int(b.is_right) = {b}, n, 0)) AS {name}"
            )
            for name, (a, b) in cells.items()
        )
    )
    statistic = safe_divide_sql(
        "pow(greatest(abs(n_only_a - n_only_b) - 1, 0), 2)", "n_only_a + n_only_b"
    )
    better_candidate = "IF(n_only_a > n_only_b, candidate_a, candidate_b)"
    return counts.selectExpr("*", f"{statistic} AS statistic").selectExpr(
        "*",
        f"IF(statistic > {_CHI_SQUARED_CRITICAL_VALUE}D, {better_candidate}, NULL) AS better_candidate",
    )


def ranking_sort_keys(score: str, candidate: str) -> str:
    """Return ascending sort keys: highest score first, nulls last, ties to the lowest candidate."""
    return f"{score} IS NULL, -round({score}, {SCORE_DECIMALS}), {candidate}"
