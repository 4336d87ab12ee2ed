"""Mergeable aggregates for the seven signal statistics, and helpers to unpivot them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tiltwise.schema import CHANNELS, SENSORS, STATISTICS

SENSOR_FROM_CHANNEL_SQL = "substring_index(channel, '_', 1) AS sensor"


def signal_aggregates(channels: Sequence[str] = CHANNELS) -> list[Column]:
    """Return five aggregates per channel, from which ``signal_statistics`` derives all seven.

    Using only five keeps the aggregation buffers within Spark's codegen field limit.
    """
    return [
        expr(aggregate)
        for channel in channels
        for aggregate in (
            f"avg({channel}) AS {channel}_average",
            f"var_samp({channel}) AS {channel}_variance",
            f"min({channel}) AS {channel}_min",
            f"max({channel}) AS {channel}_max",
            f"avg({channel} * {channel}) AS {channel}_power",
        )
    ]


def signal_statistics(channels: Sequence[str] = CHANNELS) -> list[str]:
    """Derive the ``<channel>_<statistic>`` columns, in feature order, from ``signal_aggregates``.

    Constant channels get exact values, because floating-point error would otherwise make a
    constant feature appear to have nonzero variance to a scaler.
    """
    columns = []
    for channel in channels:
        min_col = f"{channel}_min"
        max_col = f"{channel}_max"
        is_constant = f"{min_col} = {max_col}"
        variance = f"{channel}_variance * IF({is_constant}, 0D, 1D)"
        columns += [
            f"IF({is_constant}, {min_col}, {channel}_average) AS {channel}_mean",
            f"sqrt({variance}) AS {channel}_std",
            f"{variance} AS {channel}_var",
            min_col,
            max_col,
            f"{max_col} - {min_col} AS {channel}_range",
            f"IF({is_constant}, abs({min_col}), sqrt({channel}_power)) AS {channel}_rms",
        ]
    return columns


def unpivot_by_channel(
    measures: Sequence[str] = STATISTICS,
    channels: Sequence[str] = CHANNELS,
    key_col: str = "channel",
) -> str:
    """Return SQL that unpivots ``<channel>_<measure>`` columns into one row per channel."""
    stack_args = ", ".join(
        ", ".join([f"'{channel}'", *(f"{channel}_{measure}" for measure in measures)])
        for channel in channels
    )
    return f"stack({len(channels)}, {stack_args}) AS ({key_col}, {', '.join(measures)})"


def unpivot_by_sensor(measures: Sequence[str]) -> str:
    """Return SQL that unpivots ``<sensor>_<measure>`` columns into one row per ``sensor``."""
    return unpivot_by_channel(measures, SENSORS, "sensor")
