import numpy as np
import pytest

from tests import brute_force
from tests.helpers import frame, to_features_and_labels
from tiltwise.models import newton, passes
from tiltwise.models.base import Fit, MissingClassError, TrainingSet
from tiltwise.models.margin import Adaline, Logistic, Svm
from tiltwise.operators import batches
from tiltwise.plans import detectors
from tiltwise.schema import FEATURES
from tiltwise.session import create_small_dataframe
from tiltwise.sources.workspace import Workspace


def make_2d_df(spark, x, labels, folds=None):
    folds = np.zeros(len(x), int) if folds is None else folds
    rows = zip(range(len(x)), labels.tolist(), folds.tolist(), *x.T.tolist())
    return create_small_dataframe(
        spark, rows, "recording_id bigint, label int, fold int, a double, b double"
    )


def make_noisy_2d_data(n_rows: int = 240):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n_rows, 2))
    return (
        x,
        (x[:, 0] + 0.6 * rng.normal(size=n_rows) > 0.9).astype(int),
        np.arange(n_rows) % 3,
    )


@pytest.mark.parametrize(
    ("job", "family", "penalty", "strength"),
    [
        (detectors.adaline_l2_fit, "adaline", "l2", 0.1),
        (detectors.adaline_l1_fit, "adaline", "l1", 0.01),
        (detectors.logistic_l2_fit, "logistic", "l2", 0.1),
        (detectors.logistic_l1_fit, "logistic", "l1", 0.1),
        (detectors.svm_linear_fit, "svm", "l2", 0.01),
    ],
)
def test_linear_fits_minimize_objective(
    spark, medium_dir, medium, job, family, penalty, strength
):
    terms = (
        frame(job(spark, medium_dir)).set_index("term").loc[[*FEATURES, "intercept"]]
    )
    x_raw, labels = to_features_and_labels(medium.train)
    x, _ = brute_force.standardize(x_raw, x_raw)
    np.testing.assert_allclose(terms.center[:-1], x_raw.mean(axis=0))
    np.testing.assert_allclose(terms.scale[:-1], x_raw.std(axis=0))
    weights = terms.coefficient.to_numpy()
    objective = brute_force.linear_objective(
        family, penalty, strength, x, labels, weights
    )
    np.testing.assert_allclose(terms.objective, objective, rtol=1e-9)
    assert set(terms.n_train) == {len(x)}
    if family == "svm":
        assert (
            objective
            <= brute_force.solve_svm_dual(x @ x.T, labels, strength)[2] * 1.001
        )
    else:
        optimal_weights = brute_force.fit_proximal_gradient(
            family, penalty, strength, x, labels
        )
        min_objective = brute_force.linear_objective(
            family, penalty, strength, x, labels, optimal_weights
        )
        assert objective == pytest.approx(min_objective, rel=1e-7)
        assert ((weights == 0) == (optimal_weights == 0)).all()
        np.testing.assert_allclose(weights, optimal_weights, atol=1e-3)


def test_rbf_margins_are_close_to_exact_svm(spark, medium_dir, medium):
    exact_margins = brute_force.svm_margins(
        *to_features_and_labels(medium.train),
        to_features_and_labels(medium.test)[0],
        c=0.1,
        gamma=0.005
    )
    for n_landmarks, tolerance in ((1024, 0.01), (128, 0.06)):
        predictions_df = detectors.svm_rbf_predictions(
            spark, medium_dir, n_landmarks=n_landmarks
        )
        predictions = frame(predictions_df, "recording_id")
        assert np.abs(predictions.margin - exact_margins).mean() < tolerance
        assert (predictions.prediction == (predictions.margin > 0)).all()


@pytest.mark.filterwarnings("ignore:.*ran out of landmarks")
def test_only_rbf_svm_separates_concentric_circles(spark):
    rng = np.random.default_rng(2)
    labels = np.arange(200) % 2
    angles = rng.uniform(0, 2 * np.pi, 200)
    x = (3 - 2 * labels + rng.normal(0, 0.1, 200)) * np.array(
        [np.cos(angles), np.sin(angles)]
    )
    train_df = make_2d_df(spark, x.T, labels)
    fitted = TrainingSet(train_df, "ab").fit(
        [Fit(Svm(1.0), 1), Fit(Svm(1.0, 1.0, n_landmarks=32), 2)]
    )
    predictions = frame(fitted.predict(train_df))
    is_correct = (predictions.label == predictions.prediction).groupby(
        predictions.candidate
    )
    assert is_correct.mean()[1] < 0.8 and is_correct.mean()[2] == 1


@pytest.mark.filterwarnings("ignore:.*ran out of landmarks")
def test_models_are_independent_of_held_out_rows_and_partitioning(spark, monkeypatch):
    x, labels, folds = make_noisy_2d_data()
    detector_configs = [
        Adaline("l1", 0.05),
        Logistic("l1", 0.2),
        Svm(0.5),
        Svm(0.5, 0.3, n_landmarks=12),
    ]
    fits = [
        Fit(detector, candidate, fold=2)
        for candidate, detector in enumerate(detector_configs)
    ]
    baseline = TrainingSet(make_2d_df(spark, x, labels, folds), "ab").fit(fits)

    monkeypatch.setattr(passes, "MAX_TASK_ROWS", 25)
    monkeypatch.setattr(passes, "MAX_PASS_BYTES", 1000)
    monkeypatch.setattr(batches, "_MAX_COLLECTED_BYTES", 0)
    x[folds == 2], labels[folds == 2] = 1e12, 1
    repartitioned = TrainingSet(make_2d_df(spark, x, labels, folds), "ab").fit(fits)
    for baseline_model, model in zip(
        baseline.models, repartitioned.models, strict=True
    ):
        np.testing.assert_allclose(
            baseline_model.weights, model.weights, rtol=1e-6, atol=1e-9
        )


def test_strong_l1_penalty_leaves_only_intercept(spark):
    x, labels, _ = make_noisy_2d_data()
    fits = [Fit(Adaline("l1", 100.0)), Fit(Logistic("l1", 1e-4))]
    adaline, logistic = TrainingSet(make_2d_df(spark, x, labels), "ab").fit(fits).models
    weighted_n_fall = 10 * labels.sum()
    n_other = (1 - labels).sum()
    np.testing.assert_allclose(
        adaline.weights,
        [0, 0, (weighted_n_fall - n_other) / (weighted_n_fall + n_other)],
    )
    np.testing.assert_allclose(
        logistic.weights, [0, 0, np.log(weighted_n_fall / n_other)], rtol=1e-3
    )


def test_fits_separable_duplicate_rows_with_constant_feature(spark):
    x = np.array([[-1.0, 7.0], [1.0, 7.0]] * 20)
    labels = np.array([0, 1] * 20)
    fits = [Fit(Svm(100.0)), Fit(Logistic("l2", 100.0)), Fit(Adaline("l1", 1e-6))]
    svm, logistic, adaline = (
        TrainingSet(make_2d_df(spark, x, labels), "ab").fit(fits).models
    )
    assert svm.objective == pytest.approx(0.5, rel=1e-3)
    assert svm.weights[1] == logistic.weights[1] == adaline.weights[1] == 0


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        TrainingSet(make_2d_df(spark, *make_noisy_2d_data()), "ab").fit([Fit(Svm(1.0))])


def test_missing_class_raises_for_training_set_but_not_for_fold(spark):
    x, _, folds = make_noisy_2d_data(30)
    with pytest.raises(MissingClassError, match="0 falls and 30 other"):
        TrainingSet(make_2d_df(spark, x, folds * 0), "ab").require_both_classes()
    train_df = make_2d_df(spark, x, (folds == 1).astype(int), folds)
    fitted = TrainingSet(train_df, "ab").fit([Fit(Logistic("l2", 1.0), fold=1)])
    assert set(frame(fitted.predict(train_df)).prediction) == {0}


def test_calibration_uses_out_of_fold_margins(spark, medium_dir, medium, tmp_path):
    result = frame(
        detectors.svm_calibrated_probabilities(spark, medium_dir, tmp_path),
        "recording_id",
    )
    out_of_fold = frame(
        Workspace(spark, tmp_path).read("calibration_margins"), "recording_id"
    )
    x, labels = to_features_and_labels(medium.train)
    assert out_of_fold.recording_id.tolist() == medium.train.recording_id.tolist()
    for fold in range(5):
        held_out = (out_of_fold.inner_fold == fold).to_numpy()
        exact_margins = brute_force.svm_margins(
            x[~held_out], labels[~held_out], x[held_out], c=0.01
        )
        assert np.abs(out_of_fold.margin[held_out] - exact_margins).mean() < 0.02
    exact_margins = brute_force.svm_margins(
        x, labels, to_features_and_labels(medium.test)[0], c=0.01
    )
    assert np.abs(result.margin - exact_margins).mean() < 0.02
    (slope,), (shift,) = result.slope.unique(), result["shift"].unique()
    _, gradient = brute_force.sigmoid_loss_and_gradient(
        labels, out_of_fold.margin, slope, shift
    )
    np.testing.assert_allclose(gradient, 0, atol=1e-9)
    np.testing.assert_allclose(
        result.probability, 1 / (1 + np.exp(-slope * result.margin - shift))
    )
