"""Streaming jobs for sensor samples, which may be late or duplicated.

No watermark is used: samples are accepted and deduplicated no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession

from tiltwise.operators.features import (
    unpivot_channels,
    sample_features,
    window_features,
    join_catalog,
)
from tiltwise.operators.linear_scoring import linear_margins
from tiltwise.schema import GRID_POINTS
from tiltwise.session import checkpoint
from tiltwise.sources.tables import read_table, stream_table
from tiltwise.sources.workspace import Workspace
from tiltwise.streaming.runner import upsert_stream


def stream_recording_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert a row into ``features`` for each recording in the catalog that has new samples."""
    workspace = Workspace(spark, output_dir)
    features = sample_features(
        stream_table(spark, data_dir, "sensor_samples", files_per_batch)
    )

    def join_recordings(batch: DataFrame) -> DataFrame:
        # Checkpoint to force evaluation: a join may skip its input, but streaming state is only
        # updated when the batch is computed.
        return join_catalog(
            checkpoint(batch), read_table(spark, data_dir, "recordings")
        )

    keys = ["recording_id"]
    table = upsert_stream(
        features, workspace, "features", keys, poll_seconds, join_recordings
    )
    return unpivot_channels(table)


def stream_fall_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    window: int = GRID_POINTS,
) -> DataFrame:
    """Score each window with the saved linear detectors whenever it receives new samples.

    The ``alerts`` table holds the current margin and ``is_raised`` flag for each model and window,
    so later samples can update or retract an alert. Only raised alerts are returned.
    """
    workspace = Workspace(spark, output_dir)
    samples = stream_table(spark, data_dir, "sensor_samples", files_per_batch)
    windows = window_features(samples, length=window, stride=window)
    keys = ["model_id", "recording_id", "window_idx"]

    def score_windows(features: DataFrame) -> DataFrame:
        models = read_table(features.sparkSession, data_dir, "linear_models")
        margins = linear_margins(
            features, models, ["recording_id", "window_idx", "n_samples"]
        )
        return margins.selectExpr(
            *keys, "n_samples", "margin", "coalesce(margin > 0, false) AS is_raised"
        )

    alerts = upsert_stream(
        windows, workspace, "alerts", keys, poll_seconds, score_windows
    )
    return alerts.where("is_raised").drop("is_raised")
