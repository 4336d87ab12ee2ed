"""Test jobs against hand-computed results on small tables."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import make_input_table, append_parquet_file
from tiltwise.plans import logged, saved_models
from tiltwise.session import create_small_dataframe
from tiltwise.sources.tables import SCHEMAS


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables, runs a job and returns its sorted rows.

    Recordings are (id, activity, subject) tuples. Samples are (recording, index, value), with the
    value used for all nine channels. Predictions are (candidate, fold, recording, label, prediction).
    """

    def run_job(
        job, recordings=(), samples=(), predictions=(), models=(), **options
    ) -> list:
        tables = {
            "recordings": [
                (i, f"{i}.mat", activity, 1, subject, 0)
                for i, activity, subject in recordings
            ],
            "sensor_samples": [
                (*key, None, *[value] * 9, 0) for *key, value in samples
            ],
            "logged_predictions": [
                (candidate, fold, "test" if fold < 0 else "validation", *rest, None, 0)
                for candidate, fold, *rest in predictions
            ],
        }
        for name, rows in tables.items():
            append_parquet_file(tmp_path, name, make_input_table(name, rows))
        models_df = create_small_dataframe(spark, models, SCHEMAS["linear_models"])
        append_parquet_file(tmp_path, "linear_models", models_df.toArrow())
        return sorted(map(tuple, job(spark, str(tmp_path), **options).collect()))

    return run_job


def test_best_candidate_is_first_tied_candidate_without_failed_folds(run, tmp_path):
    candidates = {
        "candidate_id": range(5),
        "search_name": ["s"] * 5,
        "params": list("abcde"),
    }
    append_parquet_file(tmp_path, "candidates", pa.table(candidates))
    predictions = [
        *((0, 0, 1, 1, 1), (0, 1, 2, 1, None)),
        *((1, 0, 1, 1, 0), (1, 1, 2, 1, 0), (1, -1, 3, 1, 1)),
        *((2, 0, 1, 1, 1), (2, 1, 2, 1, 0), (2, -1, 3, 1, 1), (2, -1, 4, 0, 1)),
        *((3, 0, 1, 1, 0), (3, 1, 2, 1, 1), (9, 0, 1, 1, 1)),
    ]
    assert run(logged.best_candidates, predictions=predictions) == [
        ("s", 2, "c", 0.5, 3, 5 / 6)
    ]


def test_subject_metrics_aggregate_folds_and_use_logged_label(run):
    recordings = [(i, 1, 7 if i < 5 else 8) for i in range(1, 7)]
    outcomes = [(1, 1), (1, 0), (0, 1), (0, 1), (0, 0), (None, 1), (1, 1)]
    predictions = [(1, i % 2, i, *outcome) for i, outcome in enumerate(outcomes, 1)]
    assert run(logged.subject_metrics, recordings, predictions=predictions * 2) == [
        (1, "validation", 7, 1, 2, 1, 0, 1 / 3, 1 / 2, 5 / 11, 1),
        (1, "validation", 8, 0, 0, 0, 1, 0, 0, 0, 0),
    ]


def test_hardest_recordings_rank_by_most_errors_then_fewest_predictions(run):
    predicted_labels = {1: [0, 1, 1], 2: [0], 3: [0, 0, 1], 4: [1], 5: [0]}
    predictions = [
        (c, 0, i, 1, label)
        for i, labels in predicted_labels.items()
        for c, label in enumerate(labels)
    ]
    assert run(
        logged.hardest_recordings,
        [(i, 2, 9) for i in predicted_labels],
        predictions=predictions,
        n=3,
    ) == [
        (1, 1, 3, "3.mat", 2, 9, 3, 2),
        (1, 2, 2, "2.mat", 2, 9, 1, 1),
        (1, 3, 5, "5.mat", 2, 9, 1, 1),
    ]


def test_paired_tests_count_only_matched_test_rows(run):
    predictions = [(1, -1, i, 1, int(i < 2)) for i in range(12)]
    predictions += [(2, -1, i, 1, int(0 < i < 10)) for i in range(11)] * 2
    predictions += [
        (3, -1, 0, 1, 1),
        (3, -1, 1, 0, 0),
        (3, -1, 2, 1, None),
        (3, 0, 3, 1, 1),
    ]
    assert run(logged.paired_candidate_tests, predictions=predictions) == [
        (1, 2, 1, 1, 1, 8, 1, 36 / 9, 2),
        (1, 3, 1, 1, 0, 0, 0, 0, None),
        (2, 3, 1, 0, 0, 1, 0, 0, None),
    ]


def test_negative_or_empty_window_ends_episode(run):
    # Window j covers indexes 2j to 2j + 3. The window means are 3, 2, 1, 0, null, 9 and 9.
    samples = [(1, 0, 4.0), (1, 2, 2.0), (1, 4, 2.0), (1, 6, 0.0), (1, 12, 9.0)]
    models = [(5, "svm", -1.0, [("acc_x_mean", 0.0, 1.0, 1.0)])]
    episodes = run(
        saved_models.fall_episodes, samples=samples, models=models, length=4, stride=2
    )
    assert episodes == [(5, 1, 0, 5, 2, 2.0), (5, 1, 10, 15, 2, 8.0)]


def test_decision_grid_extends_one_unit_beyond_training_range(run):
    recordings = [(1, 1, 1), (2, 2, 1), (3, 2, 20)]
    samples = [
        (i, index, value)
        for i, value in enumerate([2.0, 4.0, 99.0], 1)
        for index in (0, 1)
    ]
    terms = [("acc_x_mean", 2.0, 2.0, 1.0), ("mag_z_range", 0.0, 0.0, -2.0)]
    models = [(5, "svm", -1.0, terms), (6, "svm", 0.0, terms[:1])]
    assert run(
        saved_models.decision_grid, recordings, samples, models=models, step=1.0
    ) == [
        *((5, 0, 0, -1, -1, 0), (5, 0, 1, -1, 0, 0)),
        *((5, 1, 0, 0, -1, 1), (5, 1, 1, 0, 0, 0)),
        *((5, 2, 0, 1, -1, 1), (5, 2, 1, 1, 0, 0)),
    ]
