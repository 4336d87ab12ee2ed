"""Data quality checks for gaps, duplicate samples, null readings and stuck sensors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiltwise.operators.samples import build_chunk_index, join_chunk_samples
from tiltwise.schema import CHANNELS

_AUDIT_AGGREGATES = {
    "n_rows": "sum(n_delivered) FILTER (WHERE place = 0)",
    "n_samples": "count(*)",
    "n_gaps": "count_if(n_lost > 0)",
    "longest_gap": "max(n_lost)",
    "n_incomplete": f"count_if({' OR '.join(f'{name} IS NULL' for name in CHANNELS)})",
    "n_stuck_channels": " + ".join(
        f"IF(count({name}) >= 2 AND min({name}) = max({name}), 1, 0)"
        for name in CHANNELS
    ),
}


def audit_recordings(samples: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return one row of data quality metrics for each recording present in either table."""
    exploded = join_chunk_samples(samples, build_chunk_index(samples)).selectExpr(
        "*", "posexplode(samples) AS (place, sample)"
    )
    next_idx = "coalesce(get(samples, place + 1).sample_idx, following.sample_idx)"
    gaps = exploded.selectExpr(
        "*", "sample.*", f"{next_idx} - sample.sample_idx - 1 AS n_lost"
    )
    quality_metrics = gaps.groupBy("recording_id").agg(
        *(
            expr(f"{aggregate} AS {name}")
            for name, aggregate in _AUDIT_AGGREGATES.items()
        ),
        expr(
            f"least({', '.join(f'count({name})' for name in CHANNELS)}) AS fewest_readings"
        ),
    )
    catalog = recordings.selectExpr("recording_id", "true AS listed")
    return catalog.join(quality_metrics, "recording_id", "full").selectExpr(
        "recording_id",
        "coalesce(listed, false) AS in_catalog",
        *(f"coalesce({name}, 0) AS {name}" for name in _AUDIT_AGGREGATES),
        "coalesce(listed AND fewest_readings >= 2, false) AS usable",
    )
