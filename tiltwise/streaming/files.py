"""Streaming jobs for recording files and their change events."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tiltwise.models.basis import Basis
from tiltwise.models.margin import TERM_COLUMNS, Adaline, fit_adaline
from tiltwise.operators.features import (
    valid_file_features,
    unpivot_channels,
    to_design_matrix,
    file_features,
)
from tiltwise.operators.moments import Moments, grouped_moments
from tiltwise.operators.ordering import first_row_per_group
from tiltwise.operators.profiles import class_profiles
from tiltwise.plans.files import (
    LAST_CHANGE_FIRST,
    resampled_training_files,
    training_files,
)
from tiltwise.plans.presets import STANDARD_DETECTORS
from tiltwise.schema import FEATURES
from tiltwise.session import cached, create_small_dataframe
from tiltwise.sources.folders import passed_over_files
from tiltwise.sources.recording_files import rejected_files, validate_files
from tiltwise.sources.tables import is_flat_folder, stream_recording_files, stream_table
from tiltwise.sources.workspace import Workspace
from tiltwise.streaming.runner import empty_batch, run_stream, upsert_stream

_MODEL_COLUMNS = f"{TERM_COLUMNS}, n_train bigint"
_MOMENT_COLUMNS = "batch_id bigint, label int, n bigint, mean array<double>, scatter array<array<double>>"


def stream_file_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append valid files to ``features`` and invalid files to ``quarantine`` as they arrive.

    The stream skips empty and hidden files, so a flat directory is also scanned for them after
    each batch and at the end.
    """
    workspace = Workspace(spark, output_dir)
    files = stream_recording_files(spark, data_dir, files_per_batch)

    def quarantine_skipped_files() -> None:
        if is_flat_folder(spark, data_dir):
            rejected = rejected_files(
                validate_files(passed_over_files(spark, str(data_dir)))
            )
            existing = workspace.stage("quarantine", lambda: rejected.where("false"))
            if not (
                newly_rejected := rejected.join(existing, "file_name", "left_anti")
            ).isEmpty():
                workspace.add("quarantine", newly_rejected)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(file_features(batch)) as features:
            workspace.add("features", valid_file_features(features), batch_id=batch_id)
            workspace.add("quarantine", rejected_files(features), batch_id=batch_id)
        quarantine_skipped_files()

    run_stream(files, workspace, write_batch, poll_seconds)
    quarantine_skipped_files()
    empty_df = file_features(empty_batch(files))
    return unpivot_channels(
        workspace.stage("features", lambda: valid_file_features(empty_df))
    )


def stream_file_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each file's latest change and its validation status into the ``register`` table.

    Deletions are kept as tombstones, so a late-arriving older upload cannot restore a deleted file.
    """
    workspace = Workspace(spark, output_dir)
    changes = stream_table(spark, data_dir, "file_changes", files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        entries = _to_registry_entries(
            first_row_per_group(batch, ["file_name"], LAST_CHANGE_FIRST)
        )
        workspace.add("register", entries, ["file_name"], batch_id, LAST_CHANGE_FIRST)

    run_stream(changes, workspace, write_batch, poll_seconds)
    registry = workspace.stage(
        "register", lambda: _to_registry_entries(empty_batch(changes))
    )
    return registry.drop("changed_at")


def stream_class_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each class's mean signal into ``profiles`` as training files arrive.

    State is bounded to one row per class and grid point, regardless of the number of files.
    """
    workspace = Workspace(spark, output_dir)
    files = stream_recording_files(spark, data_dir, files_per_batch)
    profiles = class_profiles(resampled_training_files(files))
    keys = ["label", "channel", "grid_idx"]
    return upsert_stream(profiles, workspace, "profiles", keys, poll_seconds)


def stream_adaline_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    detector: Adaline = STANDARD_DETECTORS["adaline"],
) -> DataFrame:
    """Incrementally train an Adaline and write it to ``model``, without rereading earlier files.

    Each batch is merged into the per-class ``moments``, from which the scaler and coefficients
    are computed exactly. The model table is empty until both classes have been seen.
    """
    workspace = Workspace(spark, output_dir)

    def update_model(batch: DataFrame, batch_id: int) -> None:
        class_moments = _merge_moments(workspace, batch, batch_id)
        terms = []
        if len(class_moments) == 2:
            total = Moments.union(class_moments.values())
            model = fit_adaline(
                detector, Basis(total.scaler()), class_moments[0], class_moments[1]
            )
            terms = [(*term, total.count) for term in model.terms(FEATURES)]
        workspace.write(
            "model", create_small_dataframe(spark, terms, _MODEL_COLUMNS).coalesce(1)
        )

    files = stream_recording_files(spark, data_dir, files_per_batch)
    run_stream(training_files(files), workspace, update_model, poll_seconds)
    return workspace.stage(
        "model", lambda: create_small_dataframe(spark, [], _MODEL_COLUMNS)
    )


def _to_registry_entries(changes: DataFrame) -> DataFrame:
    return validate_files(changes).selectExpr(
        "file_name",
        "change_id",
        "changed_at",
        "IF(is_deleted, 'deleted', status) AS status",
        "IF(status = 'ok' AND NOT is_deleted, n_rows, NULL) AS n_samples",
    )


def _merge_moments(
    workspace: Workspace, files: DataFrame, batch_id: int
) -> dict[int, Moments]:
    """Merge a batch into the stored per-class moments, skipping batches already applied."""
    stored = workspace.read("moments").collect() if workspace.has("moments") else []
    class_moments = {
        row.label: Moments(row.n, np.array(row.mean), np.array(row.scatter))
        for row in stored
    }
    if stored and stored[0].batch_id >= batch_id:
        return class_moments
    design = to_design_matrix(
        valid_file_features(file_features(files.select("file_name", "content")))
    )
    with cached(design):
        batch_moments = grouped_moments(design, FEATURES, "label")
    for label, moments in batch_moments.items():
        class_moments[label] = (
            class_moments[label].merge(moments) if label in class_moments else moments
        )
    merged = (
        (
            batch_id,
            label,
            moments.count,
            moments.mean.tolist(),
            moments.scatter.tolist(),
        )
        for label, moments in class_moments.items()
    )
    workspace.write(
        "moments",
        create_small_dataframe(workspace.spark, merged, _MOMENT_COLUMNS).coalesce(1),
    )
    return class_moments
