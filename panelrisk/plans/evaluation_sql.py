"""DuckDB SQL equivalents of the queries in :mod:`panelrisk.plans.evaluation`, excluding approximate metrics."""

TUNE_THRESHOLD_SQL = """
WITH counts AS (
    SELECT model, grid_step, threshold,
           count(*) FILTER (p_claim_pred >= threshold AND y_claim_true = 1) AS tp,
           count(*) FILTER (p_claim_pred >= threshold AND y_claim_true = 0) AS fp,
           count(*) FILTER (p_claim_pred < threshold AND y_claim_true = 1) AS fn
    FROM (
        SELECT *, (grid_step + 2) / 40 AS threshold
        FROM (SELECT *, unnest(range(37))::INT AS grid_step FROM claim_predictions WHERE split = 'val')
    ) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, grid_step) = 1 AS is_best
FROM (SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM counts)
"""

BINARY_METRICS_SQL = """
SELECT *, (tp + fn) / (tp + fp + fn + tn) AS prevalence,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
       coalesce(
           (tp::HUGEINT * tn - fp::HUGEINT * fn)
               / nullif(sqrt((tp + fp)::HUGEINT * (tp + fn) * (tn + fp) * (tn + fn)), 0),
           0
       ) AS mcc
FROM (
    SELECT split, model, count(*) FILTER (flagged AND claimed) AS tp,
           count(*) FILTER (flagged AND NOT claimed) AS fp, count(*) FILTER (NOT flagged AND claimed) AS fn,
           count(*) FILTER (NOT flagged AND NOT claimed) AS tn
    FROM (SELECT *, p_claim_pred >= threshold_used AS flagged, y_claim_true = 1 AS claimed FROM claim_predictions)
    GROUP BY split, model
)
"""

# ROC-AUC uses the rank-sum formula. Average precision is the mean of the precision at each positive row's score.
OCCURRENCE_LEADERBOARD_SQL = """
WITH ranked AS (
    SELECT split, model, y_claim_true = 1 AS claimed,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
           avg(y_claim_true) OVER (PARTITION BY split, model ORDER BY p_claim_pred DESC) AS precision_here
    FROM claim_predictions WINDOW upwards AS (PARTITION BY split, model ORDER BY p_claim_pred)
),
totals AS (
    SELECT split, model, count(*) AS n, count(*) FILTER (claimed) AS p, sum(mid_rank) FILTER (claimed) AS rank_sum,
           coalesce(avg(precision_here) FILTER (claimed), 0) AS pr_auc
    FROM ranked GROUP BY split, model
)
SELECT split, model, n AS row_count, p AS positive_rows,
       (rank_sum - p * (p + 1) / 2) / nullif(p * (n - p), 0) AS roc_auc, pr_auc,
       row_number() OVER (PARTITION BY split ORDER BY round(pr_auc, 12) DESC, model)::INT AS model_rank
FROM totals
"""

WEEKLY_TRIAGE_LIST_SQL = """
SELECT model, week_start,
       row_number() OVER (PARTITION BY model, week_start ORDER BY p_claim_pred DESC, resident_id) AS risk_rank,
       resident_id, p_claim_pred, count(*) OVER (PARTITION BY model, week_start) AS scored_residents
FROM (SELECT model, week_start, resident_id, max(p_claim_pred) AS p_claim_pred FROM claim_predictions GROUP BY ALL)
QUALIFY risk_rank <= (scored_residents + 19) // 20
"""

TYPE_CLASS_METRICS_SQL = """
SELECT *, coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS precision,
       coalesce(correct_rows / nullif(true_rows, 0), 0) AS recall,
       2 * correct_rows / (true_rows + predicted_rows) AS f1
FROM (
    SELECT split, model, claim_type, count(*) FILTER (y_type_true = claim_type) AS true_rows,
           count(*) FILTER (y_type_pred = claim_type) AS predicted_rows,
           count(*) FILTER (y_type_true = y_type_pred) AS correct_rows
    FROM (SELECT *, unnest(list_distinct([y_type_true, y_type_pred])) AS claim_type FROM type_predictions)
    GROUP BY split, model, claim_type
)
"""

_CLASSES = (
    "altercation",
    "choking",
    "elopement",
    "fall",
    "medication_error",
    "return_to_hospital",
    "wound",
)
_TRUE_PROBABILITY = f"""
CASE replace(lower(y_type_true), ' ', '_')
{" ".join(f"WHEN '{name}' THEN p_type__{name}" for name in _CLASSES)} ELSE 0 END
"""

TYPE_LEADERBOARD_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY split ORDER BY round(f1_macro, 12) DESC, model)::INT AS model_rank
FROM (
    SELECT split, model, sum(true_rows)::BIGINT AS row_count, sum(correct_rows) / sum(true_rows) AS accuracy,
           avg(recall) FILTER (true_rows > 0) AS balanced_accuracy, avg(f1) AS f1_macro,
           sum(f1 * true_rows) / sum(true_rows) AS f1_weighted
    FROM ({TYPE_CLASS_METRICS_SQL}) GROUP BY split, model
) JOIN (
    SELECT split, model, avg(-ln(least(greatest({_TRUE_PROBABILITY}, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
    FROM type_predictions GROUP BY split, model
) USING (split, model)
"""
