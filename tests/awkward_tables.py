"""Generate a small synthetic dataset that covers edge cases in the input tables."""

from pathlib import Path

import numpy as np

from tests.helpers import make_input_table, append_parquet_file, load_table
from tiltwise.operators.samples import CHUNK_SAMPLES

NAN = float("nan")


def write_edge_case_tables(data_dir: Path, model_source_dir: str) -> str:
    rng = np.random.default_rng(7)
    tables = {
        "recordings": _make_recordings(),
        "sensor_samples": _make_samples(rng),
        "logged_predictions": _make_predictions(rng),
        "recording_files": [(name, 0, None) for name in _FILE_NAMES],
    }
    for name, rows in tables.items():
        table = make_input_table(name, rows)
        for row_indices in np.array_split(rng.permutation(len(rows)), 3):
            append_parquet_file(data_dir, name, table.take(row_indices))
    for name in ("candidates", "linear_models", "forest_trees"):
        append_parquet_file(data_dir, name, load_table(model_source_dir, name))
    return str(data_dir)


_FILE_NAMES = [
    *(
        "1.1.1.10.mat",
        "1.1.1.2.mat",
        "002..03.019.mat",
        "2.é ü.1.18.again..mat",
        "3.\U0001f600.1.1.mat",
    ),
    *("3.～.1.1.mat", "1.a\nb.1.1.mat", "999999999.x.1.1.mat", "1234567890.x.1.1.mat"),
    *(
        "1.1.1.1.MAT",
        "1.1.1.1.mat\n",
        "1.1.1\n.1.mat",
        "1.1.1.mat",
        ".mat",
        "1.1.١.1.mat",
    ),
    *(" 1.1.1.1.mat", "1.1.-1.1.mat", "1.1.1.1 .mat"),
]


def _make_recordings() -> list[tuple]:
    """Build recordings with duplicate file names whose lexicographic and numeric orders differ.

    Recording 0 has no samples.
    """
    return [
        (n, f"{n % 23}.{'aZé'[n % 3]}.1.1.mat", 1 + n % 3, n % 4, 1 + n % 26, None)
        for n in range(80)
    ]


def _make_samples(rng: np.random.Generator) -> list[tuple]:
    boundary_indices = np.arange(CHUNK_SAMPLES - 700, CHUNK_SAMPLES + 700)
    sparse_indices = [
        2 * CHUNK_SAMPLES - 1,
        3 * CHUNK_SAMPLES,
        *(10**12 * np.arange(1, 40)),
    ]
    indices_by_recording = {
        1: [5],
        2: [0, 9],
        3: [*boundary_indices, *sparse_indices],
        4: range(648),
        20: range(1295),
    }
    rows = []
    for recording_id in [*range(1, 80), 900, -5]:
        sample_indices = indices_by_recording.get(
            recording_id, np.flatnonzero(rng.random(40) < 0.8)
        )
        readings = rng.normal(
            0, 1 + 2 * (recording_id % 3 == 1), (len(sample_indices), 9)
        )
        readings = (readings * np.repeat([0.3, 40, 8], 3)).astype(object)
        readings[:, 8] = 0.1
        readings[rng.random(readings.shape) < 0.02] = NAN
        readings[rng.random(readings.shape) < 0.02] = None
        if recording_id in (5, 21):
            readings[:, 6:] = None
        if recording_id == 6:
            readings[1:, 0] = NAN
        for index, values in zip(sample_indices, readings):
            tick = [float(index % 65536), None, NAN][index % 3]
            rows += [(recording_id, int(index), tick, *values, 0)] * (
                1 + (index % 5 == 0) + (index == 5)
            )
    return rows


def _make_predictions(rng: np.random.Generator) -> list[tuple]:
    """Build logged predictions that cover scoring edge cases.

    Includes tied, very large and tightly clustered scores, perfectly separable classes, a failed
    fold and an unknown candidate.
    """
    score_generators = {
        1: lambda label: label + rng.normal(),
        2: lambda label: float(rng.integers(0, 4) + label) * rng.choice([1.0, -0.0]),
        3: lambda label: 0.25,
        4: lambda label: 1e9 + 1e-3 * (label + rng.normal()),
        5: lambda label: 10.0 * label + rng.random(),
        6: lambda label: -1e200 * (label + rng.normal()),
        7: lambda label: None,
        99: lambda label: rng.normal(),
    }
    rows = []
    for candidate_id, generate_score in score_generators.items():
        for fold in range(-1, 3):
            for recording_id in range(400 if candidate_id == 1 else 60):
                label = int(
                    rng.random() < 0.3
                    and candidate_id != 99
                    and (candidate_id, fold) != (2, 1)
                )
                score = NAN if recording_id % 17 == 16 else generate_score(label)
                prediction = (
                    None
                    if (candidate_id, fold) == (4, 2)
                    else int(rng.random() < 0.3 + label / 2)
                )
                split = (
                    "test"
                    if fold < 0
                    else "validation" if recording_id % 3 == fold else "train"
                )
                logged_label = None if recording_id % 19 == 18 else label
                rows += [
                    (
                        candidate_id,
                        fold,
                        split,
                        recording_id,
                        logged_label,
                        prediction,
                        score,
                        0,
                    )
                ] * (1 + recording_id % 7 // 6)
    return rows
