"""Streaming evaluation of the predictions logged by a running model search."""

from pyspark.sql import DataFrame, SparkSession

from tiltwise.operators.evaluation import fold_scores
from tiltwise.plans.logged import FOLD_KEYS
from tiltwise.sources.tables import stream_table
from tiltwise.sources.workspace import Workspace
from tiltwise.streaming.runner import upsert_stream


def stream_fold_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each candidate's per-fold confusion counts and F2 score into ``fold_scores``."""
    workspace = Workspace(spark, output_dir)
    logged = stream_table(spark, data_dir, "logged_predictions", files_per_batch)
    predictions = logged.select(*FOLD_KEYS, "recording_id", "label", "prediction")
    scores = fold_scores(
        predictions.dropDuplicates(["candidate_id", "fold", "recording_id"]), FOLD_KEYS
    )
    return upsert_stream(scores, workspace, "fold_scores", FOLD_KEYS, poll_seconds)
