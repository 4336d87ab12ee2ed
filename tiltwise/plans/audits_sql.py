"""DuckDB SQL equivalents of the ``audits`` jobs, over views named after the input tables."""

from tiltwise.plans.features_sql import (
    DESIGN_MATRIX_SQL,
    STANDARDIZED_FEATURES_SQL,
    feature_values_sql,
)

SUSPECT_LABELS_SQL = f"""
WITH train AS (SELECT * FROM ({STANDARDIZED_FEATURES_SQL}) WHERE split = 'train'),
asking AS (SELECT *, unnest([1, 2]) AS p FROM train),
pairs AS (
    SELECT a.recording_id, a.label, p, b.recording_id AS other_id, b.label AS other_label,
           sum(abs(a.mean - b.mean) ^ p + abs(a.std - b.std) ^ p) ^ (1 / p) AS distance
    FROM asking a LEFT JOIN train b ON a.channel = b.channel AND a.recording_id != b.recording_id
    GROUP BY a.recording_id, a.label, p, b.recording_id, b.label),
nearest AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (
        PARTITION BY recording_id, p ORDER BY round(distance, 12), other_id) <= 10)
SELECT recording_id, label, p, count(other_id)::INT AS n_neighbours,
       (count(*) FILTER (other_label != label))::INT AS n_disagreeing,
       max(distance) AS kth_distance, n_disagreeing >= 8 AS is_suspect
FROM nearest GROUP BY recording_id, label, p
"""

SUBJECT_DRIFT_SQL = f"""
WITH steps AS (
    SELECT feature, value, split = 'train' AS is_train,
           sum(is_train::INT) OVER rising / sum(is_train::INT) OVER whole AS train_share,
           sum(1 - is_train::INT) OVER rising / sum(1 - is_train::INT) OVER whole AS test_share
    FROM ({feature_values_sql(DESIGN_MATRIX_SQL)})
    WINDOW whole AS (PARTITION BY feature),
           rising AS (PARTITION BY feature ORDER BY round(value, 9)))
SELECT feature, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
       avg(value) FILTER (is_train) AS train_mean, avg(value) FILTER (NOT is_train) AS test_mean,
       if(n_train * n_test > 0, max(abs(train_share - test_share)), NULL) AS distance,
       distance > 1.358 * sqrt(1 / n_train + 1 / n_test) AS drifted
FROM steps GROUP BY feature
"""
