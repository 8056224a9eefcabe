"""DuckDB reference queries that the tests use to verify the evaluation jobs' results."""

from riskmart.plans.splitting_sql import SPLIT_EXPR

USABLE_SCORES = "(SELECT * FROM score_log WHERE label IN (0, 1) AND NOT isnan(score))"

CLASSIFICATION_METRICS = """
coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""


def confusion_counts_sql(threshold: str) -> str:
    """Return the SQL aggregate expressions for the confusion matrix at ``threshold``."""
    return f"""
    count(*) FILTER (score < {threshold} AND label = 0) AS tn,
    count(*) FILTER (score >= {threshold} AND label = 0) AS fp,
    count(*) FILTER (score < {threshold} AND label = 1) AS fn,
    count(*) FILTER (score >= {threshold} AND label = 1) AS tp
    """


def risk_band_sql(score: str) -> str:
    """Return a SQL expression that maps a probability to its risk band."""
    return f"CASE WHEN {score} >= 0.5 THEN 'high' WHEN {score} >= 0.2 THEN 'medium' ELSE 'low' END"


def _auc_sql(scores: str, by: str = "model_name") -> str:
    """Build the AUC query using the rank-sum formula, with average ranks for tied scores."""
    return f"""
    SELECT {by}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           (sum(mean_rank * label) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc,
           2 * auc - 1 AS gini
    FROM (
        SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mean_rank
        FROM {scores}
    )
    GROUP BY {by}
    """


def _confusion_sql(scores: str) -> str:
    return f"""
    SELECT model_name, 0.5::DOUBLE AS threshold, {confusion_counts_sql("0.5")}, {CLASSIFICATION_METRICS}
    FROM {scores} GROUP BY model_name
    """


def _threshold_sweep_sql(scores: str) -> str:
    return f"""
    SELECT model_name, threshold, {CLASSIFICATION_METRICS}, tn, fp, fn, tp,
           (tp + fp) / (tn + fp + fn + tp) AS predicted_default_rate,
           (tn + fn) / (tn + fp + fn + tp) AS predicted_approval_rate,
           fp / nullif(fp + tn, 0) AS false_positive_rate,
           fn / nullif(fn + tp, 0) AS false_negative_rate,
           recall AS default_capture_rate
    FROM (
        SELECT model_name, threshold, {confusion_counts_sql("threshold")}
        FROM (SELECT *, unnest(range(1, 51)) / 100 AS threshold FROM {scores})
        GROUP BY model_name, threshold
    )
    """


def _best_threshold_sql(scores: str) -> str:
    return f"""
    SELECT * FROM ({_threshold_sweep_sql(scores)})
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, recall DESC, threshold) = 1
    """


def _weekly_gini_sql(scores: str) -> str:
    return f"""
    SELECT model_name, week_num, auc, gini, positives + negatives AS n
    FROM ({_auc_sql(scores, "model_name, week_num")}) WHERE week_num IS NOT NULL AND auc IS NOT NULL
    """


def _gini_stability_sql(scores: str) -> str:
    return f"""
    SELECT model_name, coalesce(weeks, 0) AS week_count,
           mean_weekly_gini + 88 * least(0, gini_slope) - 0.5 * gini_residual_std
               AS stability_metric,
           mean_weekly_gini, gini_slope, gini_residual_std
    FROM (SELECT DISTINCT model_name FROM {scores}) LEFT JOIN (
        SELECT model_name, count(*) AS weeks,
               CASE WHEN weeks > 1 THEN avg(gini) END AS mean_weekly_gini,
               CASE WHEN weeks > 1 THEN max(slope) END AS gini_slope,
               CASE WHEN weeks > 2 THEN sqrt(avg((gini - slope * week_num - intercept) ** 2))
                    WHEN weeks = 2 THEN 0 END AS gini_residual_std
        FROM (
            SELECT *, regr_slope(gini, week_num) OVER model AS slope,
                   regr_intercept(gini, week_num) OVER model AS intercept
            FROM ({_weekly_gini_sql(scores)}) WINDOW model AS (PARTITION BY model_name)
        )
        GROUP BY model_name
    ) USING (model_name)
    """


def evaluation_report_sql(scores: str) -> str:
    """Build the evaluation report query for any table or subquery of valid scores."""
    return f"""
    SELECT model_name,
           (row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name))::INT AS auc_rank,
           auc, gini, threshold, "precision", recall, f1, tn, fp, fn, tp,
           stability_metric, mean_weekly_gini, gini_slope, gini_residual_std
    FROM ({_auc_sql(scores)})
    JOIN ({_confusion_sql(scores)}) USING (model_name)
    JOIN ({_gini_stability_sql(scores)}) USING (model_name)
    """


AUC_GINI = _auc_sql(USABLE_SCORES)
CONFUSION_AT_THRESHOLD = _confusion_sql(USABLE_SCORES)
THRESHOLD_SWEEP = _threshold_sweep_sql(USABLE_SCORES)
WEEKLY_GINI = _weekly_gini_sql(USABLE_SCORES)
GINI_STABILITY = _gini_stability_sql(USABLE_SCORES)
EVALUATION_REPORT = evaluation_report_sql(USABLE_SCORES)

ROC_POINTS = f"""
SELECT DISTINCT model_name, score AS threshold,
       (sum(label) OVER at_or_above)::BIGINT AS tp, (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
       tp / sum(label) OVER model AS tpr, fp / sum(1 - label) OVER model AS fpr
FROM {USABLE_SCORES}
WINDOW model AS (PARTITION BY model_name),
       at_or_above AS (PARTITION BY model_name ORDER BY score DESC)
QUALIFY min(label) OVER model < max(label) OVER model
"""

BEST_THRESHOLD = f"""
SELECT model_name, 'max_f1_then_recall' AS selection_rule, auc, gini, threshold AS best_threshold,
       "precision", recall, f1, tn, fp, fn, tp, predicted_default_rate, predicted_approval_rate,
       false_positive_rate, false_negative_rate
FROM ({_best_threshold_sql(USABLE_SCORES)}) JOIN ({AUC_GINI}) USING (model_name)
"""

THRESHOLD_HOLDOUT_CHECK = f"""
SELECT model_name, best_threshold, tuning_f1, {confusion_counts_sql("best_threshold")}, {CLASSIFICATION_METRICS}
FROM (
    SELECT model_name, threshold AS best_threshold, f1 AS tuning_f1
    FROM ({_best_threshold_sql(f"(SELECT * FROM {USABLE_SCORES} WHERE {SPLIT_EXPR} = 'train')")})
) LEFT JOIN (SELECT * FROM {USABLE_SCORES} WHERE {SPLIT_EXPR} = 'valid') USING (model_name)
GROUP BY model_name, best_threshold, tuning_f1
"""

RISK_BAND_TOTALS = f"""
SELECT model_name, {risk_band_sql("score")} AS risk_band, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS "share", avg(score) AS mean_score,
       count(*) FILTER (label IN (0, 1)) AS labelled, count(*) FILTER (label = 1) AS "defaults",
       "defaults" / nullif(labelled, 0) AS default_rate
FROM score_log WHERE NOT isnan(score) GROUP BY model_name, risk_band
"""
