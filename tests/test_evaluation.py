import numpy as np
import pytest

from tests import brute_force
from tests.helpers import frame, run_sql
from tiltwise.functions.metrics import metric_columns
from tiltwise.operators.evaluation import classification_report
from tiltwise.operators.roc import ThresholdSweep, approximate_auc
from tiltwise.plans import logged
from tiltwise.plans.logged_sql import DISTINCT_PREDICTIONS_SQL
from tiltwise.session import create_small_dataframe


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_metrics_and_roc_match_hand_computed_values(spark, many_partitions):
    scores = {1: [0.9, 0.8, 0.6, 0.3], 0: [0.7, 0.6, 0.4, 0.2, 0.1, 0.05]}
    rows = (
        (1, label, score, int(score > 0.5))
        for label in scores
        for score in scores[label]
    )
    scored_df = create_small_dataframe(
        spark, rows, "model int, label int, score double, prediction int"
    )
    report = classification_report(scored_df, ["model"]).first()
    expected = [1, 3, 2, 1, 4, 0.7, 0.6, 0.75, 0.666667, 0.714286, 0.739130, 0.408248]
    assert list(report) == pytest.approx(expected, abs=1e-6)
    sweep = ThresholdSweep(scored_df, ["model"])
    assert sweep.auc().first().auc == 0.8125
    roc_points = [(row.fp, row.tp) for row in sweep.curve().orderBy("point").collect()]
    assert roc_points == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 2),
        (2, 3),
        (3, 3),
        (3, 4),
        (6, 4),
    ]


def test_matthews_correlation_does_not_overflow_on_large_counts(spark):
    counts = [[count * 10**10 for count in (3, 2, 1, 4)]]
    counts_df = create_small_dataframe(
        spark, counts, "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    assert counts_df.selectExpr(*metric_columns("mcc")).first().mcc == pytest.approx(
        0.408248, abs=1e-6
    )


def test_sigmoid_calibration_minimizes_loss(spark, data_dir):
    predictions = frame(run_sql(data_dir, DISTINCT_PREDICTIONS_SQL)).dropna(
        subset=["label", "score"]
    )
    groups = predictions[predictions.split == "validation"].groupby("candidate_id")
    calibrations = logged.calibrate_logged_scores(spark, data_dir).collect()
    assert sorted(row.candidate_id for row in calibrations) == list(groups.groups)
    for fit in calibrations:
        group = groups.get_group(fit.candidate_id)
        assert (fit.n_fall, fit.n_other) == (group.label.sum(), (1 - group.label).sum())
        loss, gradient = brute_force.sigmoid_loss_and_gradient(
            group.label, group.score, fit.slope, fit.shift
        )
        tolerance = 1e-9 + 1e-15 * abs(fit.shift)
        assert fit.loss == pytest.approx(loss, abs=tolerance)
        np.testing.assert_allclose(gradient, 0, atol=tolerance)
        if group.score.nunique() == 1 or group.label.nunique() == 1:
            assert fit.slope == 0


def test_approximate_auc_of_logged_candidates_is_close_to_exact(spark, data_dir):
    groups = frame(run_sql(data_dir, DISTINCT_PREDICTIONS_SQL)).groupby(
        ["candidate_id", "split"]
    )
    estimates = logged.approx_roc_auc(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == list(groups.groups)
    for row in estimates:
        group = groups.get_group(row[:2]).dropna(subset=["label", "score"])
        assert (row.n_fall, row.n_other) == (group.label.sum(), (1 - group.label).sum())
        exact_auc = (
            brute_force.auc(group.label, group.score)
            if row.n_fall and row.n_other
            else None
        )
        assert row.auc == pytest.approx(exact_auc, abs=0.0012)


def test_approximate_auc_stays_accurate_after_sketch_compression(spark):
    noise_df = spark.range(240_000).selectExpr(
        "id % 3 AS shape", "int(id % 7 = 0) AS label", "randn(1) AS noise"
    )
    scores_expr = "array(exp(40 * (noise + label)), floor(noise + label), 1 + 1e-12 * (noise + label))"
    scored_df = noise_df.selectExpr(
        "shape", "label", f"{scores_expr}[int(shape)] AS score"
    )
    exact_auc = frame(ThresholdSweep(scored_df, ["shape"]).auc(), "shape")
    np.testing.assert_allclose(
        frame(approximate_auc(scored_df, ["shape"]), "shape"), exact_auc, atol=0.0012
    )
