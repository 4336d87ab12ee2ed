"""ROC curves, AUC and decision thresholds, computed from ``label`` and ``score``.

Rows without a label, or with a null or NaN score, are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiltwise.functions.metrics import METRICS
from tiltwise.operators.ordering import SlicedGroups, first_row_per_group

IS_SCORED = "(label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))"

_RUNNING_COUNTS = {"tp": "falls", "fp": "others"}

# For each negative, count the positives (falls) with a higher score; ties count as half.
_AUC_SQL = (
    "try_divide(sum(others * (tp - falls / 2D)), double(sum(falls)) * sum(others))"
)

# The approximate AUC has an error of at most 1 / _N_QUANTILES + 2 / _SKETCH_ACCURACY.
_N_QUANTILES = 1000
_SKETCH_ACCURACY = 10_000


class ThresholdSweep:
    """Evaluate every distinct score in each group as a decision threshold.

    Rows are aggregated by score before sorting, and the sort is shared by all results.
    """

    def __init__(self, scored_df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        # Ignored rows get a null threshold, so their group still appears in ``auc``.
        thresholds = scored_df.selectExpr(
            *keys, "label", f"IF({IS_SCORED}, score, NULL) AS threshold"
        )
        threshold_counts = thresholds.groupBy(*keys, "threshold").agg(
            expr("count_if(threshold IS NOT NULL AND label = 1) AS falls"),
            expr("count_if(threshold IS NOT NULL AND label = 0) AS others"),
        )
        self._steps = SlicedGroups.of(threshold_counts, keys, "-threshold")

    def auc(self) -> DataFrame:
        """Return ``n_fall``, ``n_other`` and the exact AUC per group.

        The AUC is null if either class is absent.
        """
        cumulative = self._steps.scan({"tp": "falls"}).rows
        return cumulative.groupBy(*self._keys).agg(
            expr("sum(falls) AS n_fall"),
            expr("sum(others) AS n_other"),
            expr(f"{_AUC_SQL} AS auc"),
        )

    def curve(self) -> DataFrame:
        """Return the ROC points per group, with the origin as ``point`` 0.

        Intermediate thresholds are dropped if the next one adds the same TP and FP counts.
        """
        cumulative = self._steps.where("threshold IS NOT NULL").scan(
            _RUNNING_COUNTS, following={"next_falls": "falls", "next_others": "others"}
        )
        is_endpoint = "tp + fp = falls + others OR next_falls IS NULL"
        vertices = cumulative.where(
            f"{is_endpoint} OR falls != next_falls OR others != next_others"
        )
        numbered = vertices.scan({"point": "1"}).rows
        vertex_sql = "struct(point, threshold, fp, tp)"
        origin_sql = (
            "struct(0L AS point, double(NULL) AS threshold, 0L AS fp, 0L AS tp)"
        )
        points = numbered.selectExpr(
            *self._keys,
            "fp_total",
            "tp_total",
            f"inline(IF(point = 1, array({origin_sql}, {vertex_sql}), array({vertex_sql})))",
        )
        rates = points.selectExpr(
            "*", "try_divide(fp, fp_total) AS fpr", "try_divide(tp, tp_total) AS tpr"
        )
        return rates.drop("fp_total", "tp_total")

    def best_threshold(self, metric: str = "f2") -> DataFrame:
        """Return the threshold that maximises ``metric`` per group, with its confusion counts.

        Ties are broken by the highest threshold.
        """
        cumulative = (
            self._steps.where("threshold IS NOT NULL").scan(_RUNNING_COUNTS).rows
        )
        counts = cumulative.selectExpr(
            *self._keys,
            "threshold",
            "tp",
            "fp",
            "tp_total - tp AS fn",
            "fp_total - fp AS tn",
        )
        with_metric = counts.selectExpr("*", f"{METRICS[metric]} AS {metric}")
        return first_row_per_group(
            with_metric, self._keys, f"{metric} DESC, threshold DESC"
        )


def approximate_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exact class counts and an AUC accurate to 0.0012, without sorting the rows.

    Each class is approximated by evenly spaced quantiles of its scores. They come from a mergeable
    sketch with bounded rank error, so the bound holds regardless of score range or ties.
    """
    percentiles = f"array({', '.join(f'{(i + 0.5) / _N_QUANTILES}D' for i in range(_N_QUANTILES))})"
    cleaned = scored_df.selectExpr(
        *keys, "label", f"IF({IS_SCORED}, score, NULL) AS score"
    )
    sketches = cleaned.groupBy(*keys, "label").agg(
        expr("count(score) AS n"),
        expr(
            f"percentile_approx(score, {percentiles}, {_SKETCH_ACCURACY}) AS quantiles"
        ),
    )
    quantiles = sketches.selectExpr(
        *keys, "label", "n", "explode_outer(quantiles) AS score"
    )
    score_counts = quantiles.groupBy(*keys, "score").agg(
        expr("count_if(label = 1 AND n > 0) AS falls"),
        expr("count_if(label = 0 AND n > 0) AS others"),
        expr("max(IF(label = 1, n, 0)) AS n_fall"),
        expr("max(IF(label = 0, n, 0)) AS n_other"),
    )
    cumulative = score_counts.selectExpr(
        "*",
        f"sum(falls) OVER (PARTITION BY {', '.join(keys)} ORDER BY score DESC) AS tp",
    )
    return cumulative.groupBy(*keys).agg(
        expr("max(n_fall) AS n_fall"),
        expr("max(n_other) AS n_other"),
        expr(f"{_AUC_SQL} AS auc"),
    )
