"""DuckDB SQL equivalents of the ``saved_models`` jobs, using views named after the input tables."""

from tiltwise.plans.features_sql import (
    DESIGN_MATRIX_SQL,
    RECORDING_FEATURES_SQL,
    feature_values_sql,
)
from tiltwise.plans.signals_sql import READINGS_SQL, SIGNAL_STATISTICS_SQL
from tiltwise.schema import FEATURES

_TERMS_SQL = """
SELECT * REPLACE (if(scale = 0, 1, scale) AS scale)
FROM (SELECT model_id, family, intercept, len(terms) AS n_terms,
             generate_subscripts(terms, 1) AS term, unnest(terms, recursive := true)
      FROM linear_models)
"""

_NODES_SQL = (
    "SELECT forest_id, tree_id, unnest(nodes, recursive := true) FROM forest_trees"
)

_MARGIN_SQL = """
if(count(value) = count(*), intercept + sum(coefficient * (value - center) / scale), NULL) AS margin
"""


def window_margins_sql(length: int, stride: int) -> str:
    """Build SQL that computes each model's margin for every non-empty window."""
    window_stats_sql = f"""
    SELECT recording_id, window_idx, count(*) AS n_samples, channel, {SIGNAL_STATISTICS_SQL}
    FROM (SELECT *, sample_idx // {stride} - unnest(range({length // stride})) AS window_idx
          FROM ({READINGS_SQL}))
    WHERE window_idx >= 0 GROUP BY recording_id, window_idx, channel
    """
    return f"""
    SELECT model_id, recording_id, window_idx, n_samples, {_MARGIN_SQL}
    FROM ({feature_values_sql(window_stats_sql)}) JOIN ({_TERMS_SQL}) USING (feature)
    GROUP BY model_id, intercept, recording_id, window_idx, n_samples
    """


LINEAR_SCORES_SQL = f"""
SELECT model_id, recording_id, {_MARGIN_SQL}, (margin > 0)::INT AS prediction,
       if(family = 'logistic', 1 / (1 + exp(-margin)), NULL) AS probability
FROM ({feature_values_sql(RECORDING_FEATURES_SQL)}) JOIN ({_TERMS_SQL}) USING (feature)
GROUP BY model_id, family, intercept, recording_id
"""

FALL_EPISODES_SQL = f"""
SELECT model_id, recording_id, 324 * min(window_idx) AS start_idx,
       324 * max(window_idx) + 647 AS end_idx, count(*) AS n_windows, max(margin) AS peak_margin
FROM (SELECT *, window_idx - row_number() OVER (
                    PARTITION BY model_id, recording_id ORDER BY window_idx) AS run
      FROM ({window_margins_sql(648, 324)}) WHERE margin > 0)
GROUP BY model_id, recording_id, run
"""

DECISION_GRID_SQL = f"""
WITH axes AS (
    SELECT model_id, intercept, term, coefficient, min((value - center) / scale) - 1 AS low,
           max((value - center) / scale) + 1 AS high
    FROM ({feature_values_sql(DESIGN_MATRIX_SQL)}) JOIN ({_TERMS_SQL}) USING (feature)
    WHERE split = 'train' AND n_terms = 2 GROUP BY ALL),
ticks AS (
    SELECT *, low + i * 0.02::DOUBLE AS x
    FROM (SELECT *, unnest(range(((high - low) / 0.02)::BIGINT + 2))::INT AS i FROM axes)
    WHERE x < high - 1e-11)
SELECT model_id, a.i AS i1, b.i AS i2, a.x AS x1, b.x AS x2,
       (a.intercept + a.coefficient * a.x + b.coefficient * b.x > 0)::INT AS prediction
FROM ticks a JOIN ticks b USING (model_id) WHERE a.term = 1 AND b.term = 2
"""

FOREST_SCORES_SQL = f"""
WITH RECURSIVE nodes AS MATERIALIZED ({_NODES_SQL}),
features AS MATERIALIZED ({feature_values_sql(DESIGN_MATRIX_SQL)}),
walk AS (
    SELECT recording_id, tree_id, 1::BIGINT AS node
    FROM (SELECT DISTINCT recording_id FROM features), forest_trees
    UNION ALL
    SELECT recording_id, tree_id, 2 * node + (value > threshold)::INT
    FROM walk JOIN nodes USING (tree_id, node) JOIN features USING (recording_id, feature))
SELECT forest_id, recording_id, avg(n_fall / (n_other + n_fall)) AS probability,
       (probability > 0.5)::INT AS prediction
FROM walk JOIN nodes USING (tree_id, node) WHERE feature IS NULL
GROUP BY forest_id, recording_id
"""

FOREST_IMPORTANCES_SQL = f"""
WITH nodes AS (SELECT *, 2 * n_other * n_fall / (n_other + n_fall) AS impurity FROM ({_NODES_SQL})),
decreases AS (
    SELECT parent.forest_id, parent.tree_id, parent.feature,
           parent.impurity - sum(child.impurity) AS decrease
    FROM nodes parent
    JOIN nodes child ON child.tree_id = parent.tree_id AND child.node // 2 = parent.node
    GROUP BY parent.forest_id, parent.tree_id, parent.node, parent.feature, parent.impurity),
trees AS (
    SELECT tree_id, sum(decrease) AS total, count(*) OVER (PARTITION BY forest_id) AS n_trees
    FROM decreases GROUP BY forest_id, tree_id HAVING total > 1e-12),
shares AS (
    SELECT forest_id, feature, sum(decrease / total / n_trees) AS share
    FROM decreases JOIN trees USING (tree_id) GROUP BY ALL),
slots AS (
    SELECT forest_id, unnest({list(FEATURES)}) AS feature, unnest(range(63))::INT AS feature_idx
    FROM (SELECT DISTINCT forest_id FROM forest_trees))
SELECT *, (row_number() OVER (PARTITION BY forest_id
                              ORDER BY round(importance, 12) DESC, feature_idx DESC))::INT AS rank
FROM (SELECT slots.*, coalesce(share, 0) AS importance
      FROM slots LEFT JOIN shares USING (forest_id, feature))
"""
