"""Signal features of recordings, files and windows, and the design matrix built from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiltwise.functions import labels
from tiltwise.functions.file_names import trial_ids
from tiltwise.functions.statistics import (
    unpivot_by_channel,
    signal_aggregates,
    signal_statistics,
)
from tiltwise.operators.samples import deduplicate_samples
from tiltwise.schema import CHANNELS, FEATURES, TRIAL_IDS
from tiltwise.sources.recording_files import decode_files, sample_rows

# If a channel's variance is non-null, so are all its other statistics.
IS_COMPLETE = " + ".join(f"{channel}_var" for channel in CHANNELS) + " IS NOT NULL"


def signal_features(
    samples: DataFrame,
    keys: Sequence[str],
    channels: Sequence[str] = CHANNELS,
    **extra_aggs: str,
) -> DataFrame:
    """Compute ``n_samples`` and seven statistics per channel for each group, in one aggregation.

    Missing readings must be null. ``extra_aggs`` maps output columns to additional SQL aggregates.
    """
    named_aggs = {"n_samples": "count(sample_idx)", **extra_aggs}
    aggregated = samples.groupBy(*keys).agg(
        *(expr(f"{aggregate} AS {name}") for name, aggregate in named_aggs.items()),
        *signal_aggregates(channels),
    )
    return aggregated.selectExpr(*keys, *named_aggs, *signal_statistics(channels))


def sample_features(samples: DataFrame) -> DataFrame:
    """Deduplicate the samples and compute features per ``recording_id``."""
    return signal_features(deduplicate_samples(samples), ["recording_id"])


def join_catalog(features: DataFrame, recordings: DataFrame) -> DataFrame:
    """Inner-join ``sample_features`` output to the catalog, adding trial ids, class and split."""
    catalog = recordings.selectExpr(
        "recording_id", "file_name", *TRIAL_IDS, labels.fall_column(), labels.split()
    )
    return catalog.join(features, "recording_id")


def window_features(samples: DataFrame, length: int, stride: int) -> DataFrame:
    """Compute features per sliding window; ``window_idx`` j starts at sample ``j * stride``."""
    if not 0 < stride <= length:
        raise ValueError("The stride must be positive and at most the window length.")
    first_window = f"greatest(sample_idx - {length - stride}, 0) DIV {stride}"
    windowed = deduplicate_samples(samples).selectExpr(
        "*", f"explode(sequence({first_window}, sample_idx DIV {stride})) AS window_idx"
    )
    return signal_features(windowed, ["recording_id", "window_idx"])


def file_features(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its ``status``, ``detail`` and features.

    Rejected files keep their row, so one decoding pass serves both features and quarantine.
    """
    keys = [*files.drop("content").columns, "status", "detail"]
    return signal_features(sample_rows(decode_files(files)), keys)


def valid_file_features(features: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Keep valid ``file_features`` rows and derive trial ids, class and split from file names."""
    valid_files = features.where("status = 'ok'").selectExpr("*", *trial_ids())
    return valid_files.selectExpr(
        "file_name",
        *passthrough_cols,
        *TRIAL_IDS,
        labels.fall_column(),
        labels.split(),
        "n_samples",
        *FEATURES,
    )


def to_design_matrix(features: DataFrame) -> DataFrame:
    """Build the model input: drop rows with null features and add ``label`` and ``weight``."""
    complete = features.where(IS_COMPLETE)
    labelled = complete.selectExpr("*", labels.label()).selectExpr(
        "*", labels.weight_column()
    )
    return labelled.drop("activity", "fall", "n_samples")


def unpivot_channels(features: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per channel, keeping ``id_cols`` (default: all non-feature columns)."""
    id_cols = id_cols or [name for name in features.columns if name not in FEATURES]
    return features.selectExpr(*id_cols, unpivot_by_channel())
