"""Streaming aggregations for service and model monitoring metrics.

State is aggregated by day or week, so no watermark is needed and late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators.decisions import DEFAULT_THRESHOLD, confusion
from riskmart.operators.ranking_power import filter_valid_scores
from riskmart.plans.serving import SERVED_MODEL
from riskmart.schema import MODEL, PROBABILITY, WEEK
from riskmart.sources.tables import Inputs
from riskmart.sources.workspace import Workspace
from riskmart.streaming.runner import upsert_streaming_aggregate
from riskmart.streaming.scoring import request_outcomes

SCORE_SCHEMA = "model_name string, week_num int, label int, score double"


def stream_daily_band_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate request count and mean probability by day and outcome (risk band or 'rejected')."""
    outcomes = request_outcomes(Inputs(spark, data_dir), model_name, files_per_batch)
    totals = outcomes.groupBy(
        F.col("received_at").cast("date").alias("request_date"),
        F.coalesce("risk_band", F.lit("rejected")).alias("outcome"),
    ).agg(F.count("*").alias("requests"), F.avg(PROBABILITY).alias("mean_probability"))
    workspace = Workspace(spark, out_dir)
    return upsert_streaming_aggregate(
        totals, workspace, "daily_band_counts", ["request_date", "outcome"]
    )


def stream_weekly_confusion(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute each model's weekly confusion matrix, precision, recall and F1 at threshold 0.5."""
    scores = filter_valid_scores(
        Inputs(spark, data_dir).stream("score_log", SCORE_SCHEMA, files_per_batch)
    )
    scores_with_week = scores.filter(F.col(WEEK).isNotNull())
    metrics = confusion(scores_with_week, DEFAULT_THRESHOLD, by=[MODEL, WEEK]).drop(
        "threshold"
    )
    return upsert_streaming_aggregate(
        metrics, Workspace(spark, out_dir), "weekly_confusion", [MODEL, WEEK]
    )
