"""DuckDB SQL equivalents of the ``features`` jobs, using views named after the input tables."""

from tiltwise.plans.signals_sql import (
    LABELLED_RECORDINGS_SQL,
    READINGS_SQL,
    SIGNAL_STATISTICS_SQL,
)
from tiltwise.schema import STATISTICS

_STATISTICS = ", ".join(f'"{name}"' for name in STATISTICS)


def feature_values_sql(channel_stats_sql: str) -> str:
    """Build SQL that unpivots per-channel statistics into ``feature`` and ``value`` columns."""
    return f"""
    SELECT * EXCLUDE (channel, statistic), channel || '_' || statistic AS feature
    FROM ({channel_stats_sql}) UNPIVOT INCLUDE NULLS (value FOR statistic IN ({_STATISTICS}))
    """


RECORDING_FEATURES_SQL = f"""
SELECT recording_id, file_name, activity, repetition, subject, fall, split, count(*) AS n_samples,
       channel, {SIGNAL_STATISTICS_SQL}
FROM ({READINGS_SQL}) JOIN ({LABELLED_RECORDINGS_SQL}) USING (recording_id)
GROUP BY ALL
"""

FEATURE_PREVIEW_SQL = f"""
SELECT split,
       (dense_rank() OVER (PARTITION BY split ORDER BY file_name, recording_id))::INT AS position,
       recording_id, file_name, fall, channel, {_STATISTICS}
FROM ({RECORDING_FEATURES_SQL})
QUALIFY position <= 5
"""

SPLIT_CLASS_COUNTS_SQL = f"""
SELECT *, (sum(n_recordings) OVER side)::BIGINT AS split_total,
       n_recordings / sum(n_recordings) OVER side AS share
FROM (SELECT split, fall, label, count(*) AS n_recordings, count(DISTINCT subject) AS n_subjects
      FROM ({LABELLED_RECORDINGS_SQL}) GROUP BY ALL)
WINDOW side AS (PARTITION BY split)
"""

LABEL_CODES_SQL = f"""
WITH sides AS ({LABELLED_RECORDINGS_SQL})
SELECT fall,
       list_position((SELECT list(DISTINCT fall ORDER BY fall) FROM sides WHERE split = 'train'),
                     fall) - 1 AS code,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM sides GROUP BY fall
"""

DESIGN_MATRIX_SQL = f"""
SELECT recording_id, file_name, split, (fall = 'yes')::INT AS label,
       if(fall = 'yes', 10, 1)::DOUBLE AS weight, subject, repetition, channel, {_STATISTICS}
FROM ({RECORDING_FEATURES_SQL})
QUALIFY count({_STATISTICS.replace(",", " +")}) OVER (PARTITION BY recording_id) = 9
"""

_SCALERS = ", ".join(
    f'avg("{name}") AS center_{name}, '
    f'if(min("{name}") = max("{name}"), 1, stddev_pop("{name}")) AS scale_{name}'
    for name in STATISTICS
)

STANDARDIZED_FEATURES_SQL = f"""
WITH design AS ({DESIGN_MATRIX_SQL}),
scalers AS (SELECT channel, {_SCALERS} FROM design WHERE split = 'train' GROUP BY channel)
SELECT recording_id, split, label, channel,
       {", ".join(f'("{name}" - center_{name}) / scale_{name} AS "{name}"' for name in STATISTICS)}
FROM design JOIN scalers USING (channel)
"""

ORDERED_FOLDS_SQL = f"""
WITH ranked AS (
    SELECT recording_id, label, row_number() OVER (ORDER BY file_name, recording_id) AS overall,
           row_number() OVER (PARTITION BY label ORDER BY file_name, recording_id) AS place
    FROM ({DESIGN_MATRIX_SQL}) WHERE split = 'train' AND channel = 'acc_x'),
classes AS (
    SELECT label, count(*) AS m, sum(count(*)) OVER (ORDER BY min(overall)) - count(*) AS earlier
    FROM ranked GROUP BY label),
sizes AS (
    SELECT label, fold, m // 10 + (((fold - earlier) % 10 + 10) % 10 < m % 10)::INT AS size
    FROM (SELECT *, unnest(range(10)) AS fold FROM classes)),
ends AS (SELECT *, sum(size) OVER (PARTITION BY label ORDER BY fold) AS last_place FROM sizes)
SELECT recording_id, label, fold::INT AS fold
FROM ranked JOIN ends USING (label) WHERE place > last_place - size AND place <= last_place
"""
