"""DuckDB SQL equivalents of the ``logged`` jobs, using views named after the input tables."""

DISTINCT_PREDICTIONS_SQL = "SELECT DISTINCT * FROM logged_predictions"

CONFUSION_COUNTS_SQL = """
count(*) FILTER (label = 1 AND prediction = 1) AS tp,
count(*) FILTER (label = 0 AND prediction = 1) AS fp,
count(*) FILTER (label = 1 AND prediction = 0) AS fn,
count(*) FILTER (label = 0 AND prediction = 0) AS tn
"""

F2_SQL = "coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0)"

_PRECISION_AND_RECALL_SQL = """
coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall
"""

_SCORED_SQL = f"SELECT * FROM ({DISTINCT_PREDICTIONS_SQL}) WHERE label IS NOT NULL AND NOT isnan(score)"

_VALID_HELD_OUT_SQL = f"""
SELECT * FROM ({DISTINCT_PREDICTIONS_SQL}) JOIN recordings USING (recording_id)
WHERE split != 'train' AND label IS NOT NULL AND prediction IS NOT NULL
"""

CONFUSION_MATRICES_SQL = f"""
SELECT candidate_id, fold, split, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
       unnest([tn, fp, fn, tp]) AS n
FROM (SELECT candidate_id, fold, split, {CONFUSION_COUNTS_SQL}
      FROM ({DISTINCT_PREDICTIONS_SQL}) GROUP BY ALL)
"""

HOLDOUT_METRICS_SQL = f"""
SELECT *, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       {_PRECISION_AND_RECALL_SQL},
       coalesce(2 * tp / nullif(2 * tp + fn + fp, 0), 0) AS f1, {F2_SQL} AS f2,
       coalesce(17 * tp / nullif(17 * tp + 16 * fn + fp, 0), 0) AS f4,
       coalesce((tp::HUGEINT * tn - fp::HUGEINT * fn)
                / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
FROM (SELECT candidate_id, {CONFUSION_COUNTS_SQL}
      FROM ({DISTINCT_PREDICTIONS_SQL}) WHERE split = 'test' GROUP BY ALL)
"""

FOLD_SCORE_SUMMARY_SQL = f"""
WITH folds AS (
    SELECT *, if(tp + fp + fn + tn > 0, {F2_SQL}, NULL) AS f2
    FROM (SELECT candidate_id, fold, split, {CONFUSION_COUNTS_SQL}
          FROM ({DISTINCT_PREDICTIONS_SQL}) WHERE split != 'test' GROUP BY ALL))
SELECT candidate_id, split, count(*)::INT AS n_folds, (count(*) - count(f2))::INT AS n_failed,
       if(n_failed = 0, avg(f2), NULL) AS mean_f2, if(n_failed = 0, stddev_pop(f2), NULL) AS std_f2,
       mean_f2 - std_f2 AS lower, mean_f2 + std_f2 AS upper
FROM folds GROUP BY candidate_id, split
"""

BEST_CANDIDATES_SQL = f"""
SELECT search_name, candidate_id, params, mean_f2 AS cv_f2,
       (count(*) OVER (PARTITION BY search_name))::INT AS n_eligible, f2 AS test_f2
FROM candidates JOIN ({FOLD_SCORE_SUMMARY_SQL}) USING (candidate_id)
LEFT JOIN ({HOLDOUT_METRICS_SQL}) USING (candidate_id)
WHERE split = 'validation' AND mean_f2 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY search_name ORDER BY round(mean_f2, 12) DESC, candidate_id) = 1
"""

BEST_CANDIDATES_BY_SCORE_SQL = f"""
WITH scores AS (
    SELECT *, unnest(['cost_saved', 'threat']) AS scorer,
           unnest([(20 * tp + tn) / (20 * (tp + fn) + fp + tn),
                   tp / greatest(tp + fp + fn, 1)]) AS score
    FROM (SELECT candidate_id, fold, {CONFUSION_COUNTS_SQL}
          FROM ({DISTINCT_PREDICTIONS_SQL}) WHERE split = 'validation' GROUP BY ALL)),
means AS (
    SELECT scorer, candidate_id, avg(score) AS cv_score FROM scores
    GROUP BY ALL HAVING min(tp + fp + fn + tn) > 0)
SELECT search_name, scorer, candidate_id, params, cv_score
FROM candidates JOIN means USING (candidate_id)
QUALIFY row_number() OVER (
    PARTITION BY search_name, scorer ORDER BY round(cv_score, 12) DESC, candidate_id) = 1
"""

ROC_CURVES_SQL = f"""
WITH steps AS (
    SELECT candidate_id, fold, split, score, sum(1 - label) AS others, sum(label) AS falls
    FROM ({_SCORED_SQL}) WHERE split != 'train' GROUP BY ALL),
kept AS (
    SELECT candidate_id, fold, split, score, (sum(others) OVER falling)::BIGINT AS fp,
           (sum(falls) OVER falling)::BIGINT AS tp
    FROM steps
    WINDOW falling AS (PARTITION BY candidate_id, fold, split ORDER BY score DESC)
    QUALIFY lag(score) OVER falling IS NULL
         OR [others, falls] IS DISTINCT FROM lead([others, falls]) OVER falling
    UNION ALL SELECT DISTINCT candidate_id, fold, split, NULL, 0, 0 FROM steps)
SELECT candidate_id, fold, split, row_number() OVER (curve ORDER BY fp + tp) - 1 AS point,
       score AS threshold, fp, tp, fp / nullif(max(fp) OVER curve, 0) AS fpr,
       tp / nullif(max(tp) OVER curve, 0) AS tpr
FROM kept WINDOW curve AS (PARTITION BY candidate_id, fold, split)
"""

# Compute AUC with the Mann-Whitney rank-sum formula; tied scores get their average rank.
ROC_AUC_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY candidate_id, fold, split ORDER BY score)
              + (count(*) OVER (PARTITION BY candidate_id, fold, split, score) - 1) / 2 AS place
    FROM ({_SCORED_SQL}))
SELECT candidate_id, fold, split, count(*) FILTER (label = 1) AS n_fall,
       count(*) FILTER (label = 0) AS n_other,
       (sum(label * place) - n_fall * (n_fall + 1) / 2) / nullif(n_fall * n_other, 0) AS auc
FROM (SELECT DISTINCT candidate_id, fold, split FROM logged_predictions)
LEFT JOIN ranked USING (candidate_id, fold, split)
GROUP BY candidate_id, fold, split
"""

BEST_F2_THRESHOLDS_SQL = f"""
WITH scored AS ({_SCORED_SQL}),
swept AS (
    SELECT DISTINCT candidate_id, score AS threshold, (sum(label) OVER falling)::BIGINT AS tp,
           (sum(1 - label) OVER falling)::BIGINT AS fp,
           (sum(label) OVER (PARTITION BY candidate_id) - sum(label) OVER falling)::BIGINT AS fn
    FROM scored WHERE split = 'validation'
    WINDOW falling AS (PARTITION BY candidate_id ORDER BY score DESC)),
best AS (
    SELECT candidate_id, threshold, {F2_SQL} AS validation_f2, tp, fp, fn FROM swept
    QUALIFY row_number() OVER (
        PARTITION BY candidate_id ORDER BY validation_f2 DESC, threshold DESC) = 1),
alarms AS (
    SELECT candidate_id, label, (score >= threshold)::INT AS prediction
    FROM scored JOIN best USING (candidate_id) WHERE split = 'test'),
tested AS (
    SELECT candidate_id, {F2_SQL} AS test_f2
    FROM (SELECT candidate_id, {CONFUSION_COUNTS_SQL} FROM alarms GROUP BY ALL))
SELECT * FROM best LEFT JOIN tested USING (candidate_id)
"""

SUBJECT_METRICS_SQL = f"""
SELECT *, {_PRECISION_AND_RECALL_SQL}, {F2_SQL} AS f2,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate
FROM (SELECT candidate_id, split, subject, {CONFUSION_COUNTS_SQL} FROM ({_VALID_HELD_OUT_SQL}) GROUP BY ALL)
"""

HARDEST_RECORDINGS_SQL = f"""
SELECT label,
       (row_number() OVER (PARTITION BY label ORDER BY n_wrong DESC, n_scored, recording_id))::INT
           AS rank,
       * EXCLUDE (label)
FROM (SELECT label, recording_id, file_name, activity, subject, count(*) AS n_scored,
             count(*) FILTER (label != prediction) AS n_wrong
      FROM ({_VALID_HELD_OUT_SQL}) GROUP BY ALL)
WHERE n_wrong > 0
QUALIFY rank <= 100
"""

PAIRED_CANDIDATE_TESTS_SQL = f"""
WITH answers AS (
    SELECT *, label = prediction AS is_right FROM ({DISTINCT_PREDICTIONS_SQL})
    WHERE split = 'test' AND is_right IS NOT NULL)
SELECT *,
       greatest(abs(n_only_a - n_only_b) - 1, 0) ** 2 / greatest(n_only_a + n_only_b, 1)
           AS statistic,
       if(statistic > 3.841459, if(n_only_a > n_only_b, candidate_a, candidate_b), NULL)
           AS better_candidate
FROM (SELECT a.candidate_id AS candidate_a, b.candidate_id AS candidate_b, label,
             count(*) FILTER (a.is_right AND b.is_right) AS n_both,
             count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a,
             count(*) FILTER (NOT a.is_right AND b.is_right) AS n_only_b,
             count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS n_neither
      FROM answers a JOIN answers b USING (fold, recording_id, label)
      WHERE a.candidate_id < b.candidate_id GROUP BY ALL)
"""
