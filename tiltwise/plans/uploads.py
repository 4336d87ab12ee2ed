"""Classification and feature drift detection for newly uploaded recording files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiltwise.models.base import Fit, TrainingSet
from tiltwise.models.stored import score_stored, store_detector
from tiltwise.operators.drift import feature_drift
from tiltwise.operators.features import IS_COMPLETE, file_features
from tiltwise.plans.files import (
    last_changes,
    store_file_features,
    training_files,
    with_content,
)
from tiltwise.plans.inputs import Design
from tiltwise.plans.presets import STANDARD_DETECTORS
from tiltwise.schema import FEATURES
from tiltwise.session import checkpoint, run_in_parallel, union_all
from tiltwise.sources.recording_files import rejected_files
from tiltwise.sources.tables import read_recording_files, read_table
from tiltwise.sources.workspace import Workspace


def classify_uploaded_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Train all five model families, then classify the latest upload of each changed file.

    Writes ``detectors/<family>``, ``features`` and ``quarantine`` from the recording files in
    ``data_dir``, invalid uploads to ``upload_quarantine``, and results to ``predictions``.
    An upload with a missing feature gets a null prediction. With ``score_only``, the detectors
    saved in ``output_dir`` are used and the training files are not read.
    """
    workspace = Workspace(spark, output_dir)
    if not score_only:
        train_detectors(read_recording_files(spark, data_dir), workspace)
    return classify_uploads(read_table(spark, data_dir, "file_changes"), workspace)


def upload_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature distribution drift between the training recordings and the uploads.

    Drift in many features suggests that the detectors need retraining. The baseline is the
    training files before any changes are applied. Invalid files are excluded from both datasets.
    """
    baseline = file_features(training_files(read_recording_files(spark, data_dir)))
    uploads = _latest_uploads(read_table(spark, data_dir, "file_changes"))
    drift = feature_drift(
        *(df.where("status = 'ok'") for df in (baseline, uploads)), FEATURES
    )
    return drift.withColumnsRenamed(
        dict(
            n_old="n_train",
            n_new="n_uploads",
            mean_old="train_mean",
            mean_new="upload_mean",
        )
    )


def train_detectors(files: DataFrame, workspace: Workspace) -> None:
    """Fit each family's standard detector on the training subjects' files and save it."""
    design = Design.from_files(store_file_features(files, workspace))
    training_set = TrainingSet(design.train).require_both_classes()

    def train(family: str) -> None:
        fitted = training_set.fit([Fit(STANDARD_DETECTORS[family])])
        store_detector(fitted, workspace.child(f"detectors/{family}"))

    run_in_parallel(
        workspace.spark, [partial(train, family) for family in STANDARD_DETECTORS]
    )


def classify_uploads(changes: DataFrame, workspace: Workspace) -> DataFrame:
    """Score each file whose latest change is a valid upload, with one row per saved detector."""
    uploads = checkpoint(_latest_uploads(changes))
    workspace.write("upload_quarantine", rejected_files(uploads))
    valid = uploads.where("status = 'ok'")
    keys = ["file_name", "change_id"]

    def classify(family: str) -> DataFrame:
        detector_workspace = workspace.child(f"detectors/{family}")
        n_train = detector_workspace.read("detector").select("n_train").first()[0]
        scored = score_stored(detector_workspace, valid.where(IS_COMPLETE), keys)
        return union_all(
            [scored, valid.where(f"NOT ({IS_COMPLETE})").select(*keys)]
        ).selectExpr(
            *keys,
            f"'{family}' AS family",
            f"{n_train}L AS n_train",
            "score",
            "prediction",
        )

    tasks = [partial(classify, family) for family in STANDARD_DETECTORS]
    return workspace.write(
        "predictions", union_all(run_in_parallel(workspace.spark, tasks))
    )


def _latest_uploads(changes: DataFrame) -> DataFrame:
    """Return the validation status and features of each file whose latest change is an upload."""
    return file_features(
        with_content(last_changes(changes).where("NOT is_deleted"), changes)
    )
