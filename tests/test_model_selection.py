"""Test grid searches, curves and diagnostics against brute-force models on the jobs' saved folds."""

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import reference_scores
from tests.helpers import frame, run_sql, to_features_and_labels
from tiltwise.models.forest import RandomForest
from tiltwise.models.knn import NearestNeighbours
from tiltwise.models.margin import Svm
from tiltwise.plans import detectors
from tiltwise.plans.features_sql import ORDERED_FOLDS_SQL
from tiltwise.plans.presets import CURVES, SEARCHES, STANDARD_DETECTORS
from tiltwise.sources.workspace import Workspace


def read_stored_table(spark, workspace_dir, name: str, *sort_cols: str):
    return frame(Workspace(spark, workspace_dir).read(name), *sort_cols)


@pytest.fixture(scope="module")
def ordered_folds(medium_dir) -> np.ndarray:
    return frame(run_sql(medium_dir, ORDERED_FOLDS_SQL), "recording_id").fold.to_numpy()


def test_preset_grids_contain_expected_fits():
    assert {name: len(grid.detectors) for name, grid in SEARCHES.items()} == (
        {"adaline": 12, "logistic": 8, "knn": 30, "forest": 72, "svm": 22}
    )
    assert sum(len(grid.sweeps) for grid in CURVES.values()) == 11
    assert sum(len(grid.detectors) * grid.folds.k for grid in CURVES.values()) == 1240
    assert SEARCHES["forest"].detectors[17] == RandomForest(50, 3, 4, 0.001)
    assert SEARCHES["svm"].detectors[14].gamma == 0.0025


@pytest.mark.parametrize("family", [*STANDARD_DETECTORS, "svm_rbf"])
def test_pca_decision_regions_match_brute_force(spark, medium_dir, medium, family):
    mesh = frame(
        detectors.component_decision_regions(spark, medium_dir, family, step=0.25)
    )
    x, labels = to_features_and_labels(medium.train)
    x_pca, _ = brute_force.standardize(*brute_force.project(x, x, 2))
    for axis, values in zip((mesh.x1, mesh.x2), x_pca.T):
        ticks = np.arange(values.min() - 1, values.max() + 1, 0.25)
        np.testing.assert_allclose(np.unique(axis), ticks, atol=1e-9)
    assert len(mesh) == mesh.x1.nunique() * mesh.x2.nunique()
    detector = STANDARD_DETECTORS.get(family, Svm(0.1, 0.5))
    expected_scores = reference_scores(
        detector, x_pca, labels, mesh[["x1", "x2"]].values
    )
    assert (mesh.prediction == (expected_scores > 0)).mean() > 0.95
    if family == "logistic":
        np.testing.assert_allclose(
            mesh.score, 1 / (1 + np.exp(-expected_scores)), atol=1e-3
        )
    else:
        errors = np.abs(
            mesh.score - expected_scores - (0.5 if family in ("knn", "forest") else 0)
        )
        assert errors.mean() < (1e-6 if family in ("adaline", "knn") else 0.05)
