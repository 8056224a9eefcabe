"""DuckDB reference queries that tests use to verify the monitoring streams' final output."""

from riskmart.plans.evaluation_sql import (
    CLASSIFICATION_METRICS,
    USABLE_SCORES,
    confusion_counts_sql,
)
from riskmart.plans.serving_sql import SCORE_REQUEST_BATCH

DAILY_BAND_COUNTS = f"""
SELECT received_at::DATE AS request_date, coalesce(risk_band, 'rejected') AS outcome,
       count(*) AS requests, avg(default_probability) AS mean_probability
FROM (SELECT DISTINCT request_id, received_at FROM scoring_requests)
LEFT JOIN ({SCORE_REQUEST_BATCH}) USING (request_id)
GROUP BY ALL
"""

WEEKLY_CONFUSION = f"""
SELECT model_name, week_num, {confusion_counts_sql("0.5")}, {CLASSIFICATION_METRICS}
FROM {USABLE_SCORES} WHERE week_num IS NOT NULL GROUP BY model_name, week_num
"""
