"""Tests that per-task pre-aggregated outcome counts match counts of row-level predictions."""

import pytest

from tiltwise.models.base import TrainingSet
from tiltwise.models.forest import RandomForest
from tiltwise.models.margin import Logistic, Svm
from tiltwise.models.selection import cross_validation_fits
from tiltwise.operators.trees import count_forest_predictions

OUTCOME_COLUMNS = ("candidate", "fold", "held_out", "label", "prediction")


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    df = spark.range(2000).selectExpr(
        "id AS recording_id",
        "int(id % 2) AS fold",
        "sin(id) AS a",
        "cos(3 * id) AS b",
        "int(sin(id) + cos(7 * id) / 2 > 0.6) AS label",
    )
    return TrainingSet(df, ["a", "b"])


@pytest.mark.parametrize(
    "detectors",
    [[Logistic("l2", 1), Svm(1, 0.5, 16)], [RandomForest(4, 2), RandomForest(6, 3)]],
)
@pytest.mark.filterwarnings("ignore:.*ran out of landmarks")
def test_preaggregated_counts_match_predictions_with_fewer_rows(training, detectors):
    fitted = training.fit(cross_validation_fits(detectors, range(2)))
    for held_out_only in (False, True):
        expected = (
            fitted.predict(training.rows, held_out_only)
            .groupBy(*OUTCOME_COLUMNS)
            .count()
        )
        counts = fitted.tally(training.rows, held_out_only)
        assert sorted(counts.groupBy(*OUTCOME_COLUMNS).sum("n").collect()) == sorted(
            expected.collect()
        )
    assert counts.count() < training.count() / 2


def test_sharded_forest_counts_match_broadcast_counts(training):
    trees = training.fit(cross_validation_fits([RandomForest(5, 2)], [0])).trees()
    unsharded, sharded = (
        count_forest_predictions(
            training.vectors(), trees, training.features, max_broadcast_nodes=limit
        )
        .groupBy("label", "row_fold", "prediction")
        .sum("n")
        for limit in (1000, 20)
    )
    assert sorted(unsharded.collect()) == sorted(sharded.collect())
