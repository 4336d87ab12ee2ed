"""DuckDB SQL equivalents of the ``signals`` jobs, using views named after the input tables."""

from tiltwise.schema import CHANNELS

_CHANNELS = ", ".join(CHANNELS)

DISTINCT_SAMPLES_SQL = f"""
SELECT DISTINCT recording_id, sample_idx,
       {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in ("tick", *CHANNELS))}
FROM sensor_samples
"""

READINGS_SQL = f"""
SELECT recording_id, sample_idx, channel, value
FROM ({DISTINCT_SAMPLES_SQL}) UNPIVOT INCLUDE NULLS (value FOR channel IN ({_CHANNELS}))
"""

LABELLED_RECORDINGS_SQL = """
SELECT *, if(activity = 2, 'yes', 'no') AS fall, (activity = 2)::INT AS label,
       if(subject <= 18, 'train', 'test') AS split
FROM recordings
"""

# Special-case constant signals to avoid floating-point error from summing their readings.
SIGNAL_STATISTICS_SQL = """
if(min(value) = max(value), min(value), avg(value)) AS mean,
stddev_samp(value) AS std, var_samp(value) AS var,
min(value) AS min, max(value) AS max, max(value) - min(value) AS range,
if(min(value) = max(value), abs(min(value)), sqrt(avg(value * value))) AS rms
"""

CLEAN_SAMPLES_SQL = f"""
SELECT recording_id, sample_idx, activity, repetition, subject, tick * 0.01 AS time_s, {_CHANNELS}
FROM ({DISTINCT_SAMPLES_SQL}) JOIN recordings USING (recording_id)
"""

QUALITY_AUDIT_SQL = f"""
WITH delivered AS (SELECT recording_id, count(*) AS n_rows FROM sensor_samples GROUP BY ALL),
steps AS (
    SELECT recording_id, ({" + ".join(CHANNELS)}) IS NULL AS incomplete,
           sample_idx - lag(sample_idx) OVER (PARTITION BY recording_id ORDER BY sample_idx) AS step
    FROM ({DISTINCT_SAMPLES_SQL})),
samples AS (
    SELECT recording_id, count(*) AS n_samples, count(*) FILTER (step > 1) AS n_gaps,
           max(step) - 1 AS longest_gap, count(*) FILTER (incomplete) AS n_incomplete
    FROM steps GROUP BY ALL),
channels AS (
    SELECT recording_id, count(*) FILTER (n >= 2 AND n_values = 1) AS n_stuck, min(n) AS fewest
    FROM (SELECT recording_id, channel, count(value) AS n, count(DISTINCT value) AS n_values
          FROM ({READINGS_SQL}) GROUP BY ALL)
    GROUP BY ALL)
SELECT recording_id, activity IS NOT NULL AS in_catalog, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_samples, 0) AS n_samples, coalesce(n_gaps, 0) AS n_gaps,
       coalesce(longest_gap, 0) AS longest_gap, coalesce(n_incomplete, 0) AS n_incomplete,
       coalesce(n_stuck, 0)::INT AS n_stuck_channels,
       activity IS NOT NULL AND coalesce(fewest, 0) >= 2 AS usable
FROM delivered JOIN samples USING (recording_id) JOIN channels USING (recording_id)
FULL JOIN recordings USING (recording_id)
"""

NORMALIZED_TIME_SQL = """
SELECT recording_id, sample_idx, row_number() OVER ordered - 1 AS position,
       count(*) OVER (PARTITION BY recording_id) AS n_samples, percent_rank() OVER ordered AS u
FROM (SELECT DISTINCT recording_id, sample_idx FROM sensor_samples)
WINDOW ordered AS (PARTITION BY recording_id ORDER BY sample_idx)
"""

RESAMPLED_RECORDINGS_SQL = f"""
WITH placed AS (
    SELECT * FROM ({DISTINCT_SAMPLES_SQL})
    JOIN ({NORMALIZED_TIME_SQL}) USING (recording_id, sample_idx)),
grid AS (
    SELECT *, grid_idx * (n_samples - 1) / 647 AS p, least(floor(p)::BIGINT, n_samples - 2) AS i
    FROM (SELECT recording_id, n_samples, unnest(range(648))::INT AS grid_idx
          FROM placed WHERE position = 1))
SELECT grid.recording_id, grid_idx, grid_idx / 647 AS u,
       {", ".join(f"a.{name} + (p - i) * (b.{name} - a.{name}) AS {name}" for name in CHANNELS)}
FROM grid
JOIN placed a ON a.recording_id = grid.recording_id AND a.position = i
JOIN placed b ON b.recording_id = grid.recording_id AND b.position = i + 1
"""

_GRID_VALUES_SQL = f"""
SELECT recording_id, split, label, split_part(channel, '_', 1) AS sensor,
       channel, grid_idx, u, value
FROM (SELECT * FROM ({RESAMPLED_RECORDINGS_SQL})
      JOIN ({LABELLED_RECORDINGS_SQL}) USING (recording_id))
UNPIVOT INCLUDE NULLS (value FOR channel IN ({_CHANNELS}))
"""

CLASS_SIGNALS_SQL = f"""
SELECT label, recording_id, grid_idx, u, unnest(['acc', 'gyro', 'mag']) AS sensor,
       unnest([acc_x, gyro_x, mag_x]) AS x, unnest([acc_y, gyro_y, mag_y]) AS y,
       unnest([acc_z, gyro_z, mag_z]) AS z
FROM ({RESAMPLED_RECORDINGS_SQL}) JOIN ({LABELLED_RECORDINGS_SQL}) USING (recording_id)
WHERE split = 'train'
"""

CLASS_PROFILES_SQL = f"""
SELECT label, sensor, channel, grid_idx, u, count(value) AS n_present,
       count(*) - count(value) AS n_missing, if(n_missing = 0, avg(value), NULL) AS mean,
       if(n_missing = 0, stddev_pop(value), NULL) AS std, mean - std AS lower, mean + std AS upper,
       avg(value) AS mean_present, stddev_pop(value) AS std_present
FROM ({_GRID_VALUES_SQL}) WHERE split = 'train'
GROUP BY label, sensor, channel, grid_idx, u
"""

PROFILE_DISTANCES_SQL = f"""
WITH points AS (
    SELECT recording_id, split = 'train' AS is_train, label, grid_idx, unnest(range(9)) AS axis,
           unnest([{_CHANNELS}]) AS value
    FROM ({RESAMPLED_RECORDINGS_SQL}) JOIN ({LABELLED_RECORDINGS_SQL}) USING (recording_id)),
compared AS (
    SELECT *, avg(if(is_train AND label = 1, value, NULL)) OVER same_point AS fall,
           avg(if(is_train AND label = 0, value, NULL)) OVER same_point AS other
    FROM points WINDOW same_point AS (PARTITION BY axis, grid_idx))
SELECT recording_id, ['acc', 'gyro', 'mag'][axis // 3 + 1] AS sensor, label,
       sqrt(avg((value - fall) ** 2)) AS fall_distance,
       sqrt(avg((value - other) ** 2)) AS other_distance,
       (fall_distance < other_distance)::INT AS nearer_label
FROM compared WHERE NOT is_train
GROUP BY recording_id, axis // 3, label
"""

CHANNEL_STATISTICS_SQL = f"""
SELECT split, label, split_part(channel, '_', 1) AS sensor, channel, count(value) AS n_present,
       count(*) - count(value) AS n_missing, {SIGNAL_STATISTICS_SQL}
FROM ({READINGS_SQL}) JOIN ({LABELLED_RECORDINGS_SQL}) USING (recording_id)
GROUP BY split, label, channel
"""
