"""DuckDB SQL equivalents of the ``exploration`` jobs, over views named after the input tables."""

from tiltwise.plans.features_sql import DESIGN_MATRIX_SQL, feature_values_sql
from tiltwise.schema import FEATURES

FEATURE_CORRELATIONS_SQL = f"""
WITH train AS (SELECT * FROM ({feature_values_sql(DESIGN_MATRIX_SQL)}) WHERE split = 'train'),
variables AS (
    SELECT *, list_position({[*FEATURES, "label"]}, feature) AS place
    FROM (SELECT recording_id, feature, value FROM train
          UNION ALL SELECT DISTINCT recording_id, 'label', label FROM train))
SELECT a.feature AS feature_a, b.feature AS feature_b,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
           AS correlation,
       count(*) AS n_train
FROM variables a JOIN variables b ON a.recording_id = b.recording_id AND a.place < b.place
GROUP BY a.feature, b.feature
"""
