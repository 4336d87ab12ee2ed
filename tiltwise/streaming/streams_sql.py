"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from tiltwise.plans.logged_sql import (
    CONFUSION_COUNTS_SQL,
    F2_SQL,
    DISTINCT_PREDICTIONS_SQL,
)
from tiltwise.plans.saved_models_sql import window_margins_sql

FALL_ALERTS_SQL = f"SELECT * FROM ({window_margins_sql(648, 648)}) WHERE margin > 0"

FOLD_SCORES_SQL = f"""
SELECT *, if(tp + fp + fn + tn > 0, {F2_SQL}, NULL) AS f2
FROM (SELECT candidate_id, fold, split, {CONFUSION_COUNTS_SQL},
             count(*) FILTER (label IS NULL OR prediction IS NULL) AS n_ignored
      FROM ({DISTINCT_PREDICTIONS_SQL}) GROUP BY ALL)
"""
