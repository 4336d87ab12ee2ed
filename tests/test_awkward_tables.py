"""Test non-SQL jobs on edge cases: constant features, dead sensors, duplicates and orphan rows."""

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import DesignArrays, frame, to_features_and_labels
from tiltwise.plans import detectors
from tiltwise.schema import FEATURES

CONSTANT_FEATURES = [name for name in FEATURES if name.startswith("mag_z")]


@pytest.fixture(scope="module")
def awkward(awkward_dir) -> DesignArrays:
    return DesignArrays.load(awkward_dir)


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (detectors.adaline_l1_fit, ("adaline", "l1", 0.01)),
        (detectors.logistic_l2_fit, ("logistic", "l2", 0.1)),
    ],
)
def test_constant_features_have_unit_scale_and_zero_coefficient(
    spark, awkward_dir, awkward, job, settings
):
    terms = frame(job(spark, awkward_dir)).set_index("term")
    assert (
        terms.loc[CONSTANT_FEATURES, ["scale", "coefficient"]].values.tolist()
        == [[1, 0]] * 7
    )
    raw_features, labels = to_features_and_labels(awkward.train)
    x, _ = brute_force.standardize(raw_features, raw_features)
    optimal_weights = brute_force.fit_proximal_gradient(*settings, x, labels)
    min_objective = brute_force.linear_objective(*settings, x, labels, optimal_weights)
    np.testing.assert_allclose(terms.objective, min_objective, rtol=1e-6)


def test_rbf_svm_margins_match_reference(spark, awkward_dir, awkward):
    expected = brute_force.svm_margins(
        *to_features_and_labels(awkward.train),
        to_features_and_labels(awkward.test)[0],
        c=0.1,
        gamma=0.005
    )
    predictions = frame(
        detectors.svm_rbf_predictions(spark, awkward_dir), "recording_id"
    )
    np.testing.assert_allclose(predictions.margin, expected, atol=0.02)


def test_constant_features_have_zero_forest_importance(spark, awkward_dir):
    ranking = frame(detectors.forest_feature_ranking(spark, awkward_dir)).set_index(
        "feature"
    )
    assert (ranking.importance[CONSTANT_FEATURES] == 0).all()
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking["rank"][CONSTANT_FEATURES].is_monotonic_decreasing
