"""Tests for RBF SVMs: bounded landmark growth, matrix-free passes and warm-started sweeps."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import brute_force
from tests.helpers import frame, load_table, to_features_and_labels
from tiltwise.models import newton, paths, priority, radial
from tiltwise.models.base import Fit, TrainingSet
from tiltwise.models.basis import Basis, BasisExpansion
from tiltwise.models.losses import HINGE
from tiltwise.models.margin import LandmarkLimitWarning, Svm
from tiltwise.models.passes import TrainingBlock
from tiltwise.models.selection import (
    Folds,
    cross_validation_fits,
    log_space,
    score_folds,
)
from tiltwise.operators.moments import Moments
from tiltwise.plans.inputs import Design


@pytest.fixture
def steps(monkeypatch) -> Counter:
    """Count the total and refinement-only passes made by RBF fits."""
    counts = Counter()
    advance = radial.RadialDescent.advance

    def counting_advance(descent, result):
        counts.update(all=1, refining=result[2] is not None)
        advance(descent, result)

    monkeypatch.setattr(radial.RadialDescent, "advance", counting_advance)
    return counts


def test_landmark_count_grows_to_fit_noisy_labels(spark, data_root, tmp_path):
    # Flip 10% of the labels so that most rows are support vectors.
    recordings = frame(load_table(data_root / "sf0.1", "recordings"))
    is_flipped = np.random.default_rng(0).random(len(recordings)) < 0.1
    recordings.loc[is_flipped, "activity"] = (1 + (recordings.activity != 2)).astype(
        "int32"
    )
    recordings.to_parquet(tmp_path / "recordings.parquet")
    (tmp_path / "sensor_samples.parquet").symlink_to(
        data_root / "sf0.1/sensor_samples.parquet"
    )
    df = Folds(5, seed=17).assign(Design.from_samples(spark, str(tmp_path)).train)
    fitted = TrainingSet(df).fit([Fit(Svm(100, 0.005), fold=0)])
    (fit,) = fitted.kernel_fits().collect()
    assert fit.n_landmarks > 1024 and not fit.is_short

    (x, labels), is_train = (
        to_features_and_labels(frame(df)),
        frame(df).fold.to_numpy() != 0,
    )
    predictions = (
        brute_force.svm_margins(x[is_train], labels[is_train], x, 100, 0.005) > 0
    )
    expected = [
        brute_force.f2(labels[mask], predictions[mask])
        for mask in (is_train, ~is_train)
    ]
    np.testing.assert_allclose(
        frame(score_folds(fitted), "split").f2, expected, atol=0.025
    )


def test_landmark_count_adapts_to_gamma_and_warns_at_limit(spark, medium_dir, medium):
    training = TrainingSet(Design.from_samples(spark, medium_dir).train)
    detectors = [Svm(0.1, 0.0001), Svm(0.1, 0.2), Svm(0.1, 0.2, n_landmarks=64)]
    with pytest.warns(LandmarkLimitWarning, match="1 of 3 fits"):
        fitted = training.fit(cross_validation_fits(detectors, [-1]))
    wide, narrow, capped = sorted(fitted.kernel_fits().collect())
    assert (wide.n_landmarks, capped.n_landmarks) == (
        128,
        64,
    ) and narrow.n_landmarks > 400
    assert (wide.is_short, narrow.is_short, capped.is_short) == (False, False, True)
    x, labels = to_features_and_labels(medium.train)
    for detector, model in zip(detectors[:2], fitted.models):
        kernel = brute_force.rbf_kernel(*brute_force.standardize(x, x), detector.gamma)
        assert (
            1
            <= model.objective / brute_force.solve_svm_dual(kernel, labels, 0.1)[2]
            < 1.025
        )


@pytest.mark.parametrize(
    "sweep",
    [
        [Svm(0.1, gamma) for gamma in log_space(-2.35, -2, 9)],
        [Svm(c, 0.01) for c in log_space(-1.35, -1, 9)],
    ],
)
def test_warm_started_sweep_reaches_same_minima_in_fewer_steps(
    spark, medium_dir, monkeypatch, steps, sweep
):
    training = TrainingSet(Design.from_samples(spark, medium_dir).train)
    warm = training.fit(cross_validation_fits(sweep, [-1]))
    n_warm_steps = steps.pop("all")
    monkeypatch.setattr(paths, "_LEAST_FITS", 99)
    cold = training.fit(cross_validation_fits(sweep, [-1]))
    objectives = (
        [model.objective for model in fitted.models] for fitted in (warm, cold)
    )
    np.testing.assert_allclose(*objectives, rtol=0.01)
    assert n_warm_steps < steps["all"] / 2


@pytest.mark.filterwarnings("ignore:.*ran out of landmarks")
def test_small_sample_steps_are_refined_to_same_minimum(spark, monkeypatch, steps):
    df = spark.range(12_000).selectExpr(
        "id AS recording_id",
        "sin(id) AS a",
        "cos(id * id) AS b",
        "sin(7 * id) AS noise",
    )
    training = TrainingSet(
        df.selectExpr("*", "int(a * b + noise / 4 > 0.4) AS label"), "ab"
    )
    objectives = []
    for min_sample_size in (10**6, 0):
        monkeypatch.setattr(radial, "_LEAST_SAMPLE", min_sample_size)
        monkeypatch.setattr(
            "tiltwise.models.margin._n_first_landmarks", lambda detector: 24
        )
        objectives.append(
            training.fit([Fit(Svm(3, 2, n_landmarks=24))]).models[0].objective
        )
        assert (steps["refining"] > 0) == (min_sample_size == 0)
    assert objectives[1] == pytest.approx(objectives[0], rel=0.02)


def test_summary_of_small_partition_is_linear_in_basis_size():
    x = np.random.default_rng(0).normal(size=(3000, 63))
    basis = Basis(Moments.of(x).scaler(), x[:1000], 0.01)
    descent = radial.RadialDescent(
        basis, frozenset(), HINGE, "l2", 1, 10, 10**7, 1000, 0.02
    )
    block = TrainingBlock(np.arange(3000), np.arange(3000) % 2, x)
    sums, *samples = descent.summarize(block, BasisExpansion(x))
    assert sums.size + sum(sample[2].size for sample in samples) < 10 * basis.size


@given(st.integers(0, 200), st.integers(1, 50), st.floats(0, 5))
def test_priority_sample_is_independent_of_partitioning(split_index, n, floor):
    rng = np.random.default_rng(0)
    columns = rng.normal(size=(200, 2)), rng.normal(size=200), rng.random(200)
    expected, *partial_samples = (
        priority.draw(*(column[row_slice] for column in columns), n, floor)
        for row_slice in (slice(None), slice(split_index), slice(split_index, None))
    )
    np.testing.assert_equal(priority.merge(*partial_samples), expected)


def test_priority_sample_estimates_total_weight():
    rng = np.random.default_rng(0)
    weights = rng.pareto(1.0, 100_000)
    sample = priority.draw(weights[:, None], weights, rng.random(100_000), 1000, 0)
    _, sampled, multipliers = priority.members(sample)
    assert len(sampled) == 1000 and sampled @ multipliers == pytest.approx(
        weights.sum(), rel=0.05
    )


def test_gamma_sweep_reuses_landmark_distances(monkeypatch):
    x = np.random.default_rng(0).normal(size=(900, 5))
    calls = []
    exponents = Basis.exponents
    monkeypatch.setattr(
        Basis, "exponents", lambda basis: calls.append(basis) or exponents(basis)
    )
    expansion = BasisExpansion(x)
    scalers = [Moments.of(x[:n]).scaler() for n in (50, 900)]
    first, second = x[:300], x[300:600]
    for scaler, landmarks in (
        (scalers[0], first),
        (scalers[1], first),
        (scalers[1], second),
    ):
        for gamma in log_space(-3, 0, 10):
            margins = expansion.margins(Basis(scaler, landmarks, gamma), np.ones(301))
            kernel = brute_force.rbf_kernel(scaler.apply(x), landmarks, gamma)
            np.testing.assert_allclose(margins, kernel.sum(axis=1) + 1, rtol=1e-12)
    assert len(calls) == 6


def test_fits_with_same_landmarks_share_kernel_values(monkeypatch):
    rng = np.random.default_rng(0)
    exp_sizes = []
    exp = np.exp
    x = rng.normal(size=(2500, 5))
    block = TrainingBlock(np.arange(2500), np.arange(2500) % 2, x)
    landmarks = x[:200]
    scaler, descents = Moments.of(x).scaler(), []
    for n, (c, gamma) in enumerate([(1, 0.1), (3, 0.2), (9, 0.1), (27, 0.1)]):
        basis = Basis(scaler, landmarks, gamma)
        descent = radial.RadialDescent(
            basis, frozenset(), HINGE, "l2", c, 10, 2500, 200, 0.02
        )
        descent.path, descent.widths = [*rng.normal(size=(n + 1, 201))], [0.5] * (n + 1)
        descent._directions = [*rng.normal(size=(n % 3, 201))]
        descents.append(descent)
    unbatched = [descent.summarize(block, BasisExpansion(x)) for descent in descents]
    monkeypatch.setattr(
        np, "exp", lambda arr, out: exp_sizes.append(arr.size) or exp(arr, out=out)
    )
    for (sums, *samples), expected in zip(
        newton._summarize_block(block, descents), unbatched, strict=True
    ):
        np.testing.assert_allclose(sums, expected[0], rtol=1e-9)
        for sample, expected_sample in zip(samples, expected[1:], strict=True):
            np.testing.assert_allclose(sample[2], expected_sample[2], rtol=1e-9)
    assert sum(exp_sizes) == 2 * 2500 * 201


def test_large_fits_pool_landmarks_and_reach_same_minima(spark, monkeypatch):
    df = spark.range(17_000).selectExpr(
        "id AS recording_id",
        *(f"xxhash64(id, '{name}') / pow(2, 63) AS {name}" for name in "abcde"),
    )
    labelled_df = df.selectExpr("*", "int(a * b + c * d + e / 4 > 0.4) AS label")
    training = TrainingSet(labelled_df, "abcd")
    fits = cross_validation_fits([Svm(0.1, 0.4), Svm(0.2, 0.4), Svm(0.1, 0.5)], [-1])
    pooled = training.fit(fits).models
    shared_landmarks = min((model.basis.landmarks for model in pooled), key=len)
    assert (
        len(shared_landmarks) > 128 and max(model.gain_left for model in pooled) <= 0.02
    )
    for model in pooled:
        np.testing.assert_array_equal(
            model.basis.landmarks[: len(shared_landmarks)], shared_landmarks
        )
    monkeypatch.setattr(paths, "_LEAST_POOLED_ROWS", 10**9)
    unpooled = [model.objective for model in training.fit(fits).models]
    np.testing.assert_allclose(
        [model.objective for model in pooled], unpooled, rtol=0.02
    )


def test_landmark_evaluation_avoids_inverting_full_kernel(monkeypatch):
    rng = np.random.default_rng(0)
    inv_sizes = []
    inv = np.linalg.inv
    x = rng.normal(size=(1500, 20))
    basis = Basis(Moments.of(x).scaler(), x[:700], 0.05)
    descent = radial.RadialDescent(
        basis, frozenset(), HINGE, "l2", 1, 10, 1500, 1000, 0.02
    )
    sample = priority.draw(x, rng.normal(size=1500), rng.random(1500), 1200, 0)
    monkeypatch.setattr(
        np.linalg, "inv", lambda arr: inv_sizes.append(len(arr)) or inv(arr)
    )
    remaining_gain, new_landmarks = descent._verdict(sample, basis.norm(), 1000)
    assert (
        max(inv_sizes) < 350 and 0.02 < remaining_gain < 1 and len(new_landmarks) == 300
    )
    monkeypatch.setattr(radial, "_WHITENED_AT_ONCE", 700)
    expected = descent._verdict(sample, basis.norm(), 1000)
    assert remaining_gain == pytest.approx(expected[0], rel=1e-9)
    np.testing.assert_array_equal(new_landmarks, expected[1])
