"""Jobs that evaluate models using the scores and labels in ``score_log``.

A row is valid if its label is 0 or 1 and its score is neither null nor NaN. Rows are not
deduplicated, and a score at or above the threshold is a predicted default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.bands import risk_band
from riskmart.functions.expressions import aggregate
from riskmart.operators import decisions, ranking_power
from riskmart.operators.splits import hash_split, training_rows, validation_rows
from riskmart.schema import MODEL, SPLIT, WEEK
from riskmart.session import pin
from riskmart.sources.tables import Inputs
from riskmart.sources.workspace import Workspace


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC and Gini, without rounding or binning scores."""
    return ranking_power.exact_auc(_read_usable_scores(spark, data_dir))


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC and Gini from quantile sketches. Cheap enough to run frequently."""
    return ranking_power.estimated_auc(_read_usable_scores(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return ranking_power.roc_curve(_read_usable_scores(spark, data_dir))


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC curve on a shared grid of 101 false-positive rates, for plotting."""
    return ranking_power.estimated_roc_curve(_read_usable_scores(spark, data_dir))


def confusion_at_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = decisions.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each model's confusion matrix at the given threshold."""
    return decisions.confusion(_read_usable_scores(spark, data_dir), threshold)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Compute classification metrics per threshold (default 0.01 to 0.50) and write them as CSV."""
    sweep_metrics = pin(
        decisions.sweep(_read_usable_scores(spark, data_dir), thresholds)
    )
    Workspace(spark, out_dir).write_csv(
        "threshold_sweep", sweep_metrics, [MODEL, "threshold"]
    )
    return sweep_metrics


def best_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Select each model's best threshold by F1, breaking ties by recall, and write it as JSON."""
    scores = _read_usable_scores(spark, data_dir)
    sweep_metrics = decisions.sweep(scores, thresholds)
    summaries = pin(
        decisions.threshold_summaries(sweep_metrics, ranking_power.exact_auc(scores))
    )
    Workspace(spark, out_dir).write_json("best_threshold", summaries)
    return summaries


def threshold_holdout_check(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[float] | None = None
) -> DataFrame:
    """Tune each model's threshold on the training split and evaluate it on the validation split.

    Uses the hash split. F1 on the tuning data is optimistically biased; the holdout F1 is not.
    """
    scores = _read_usable_scores(spark, data_dir).withColumn(SPLIT, hash_split())
    sweep_metrics = pin(decisions.sweep(scores, thresholds, by=[MODEL, SPLIT]))
    tuned_thresholds = decisions.best_thresholds(training_rows(sweep_metrics)).select(
        MODEL, "best_threshold", F.col("f1").alias("tuning_f1")
    )
    holdout_metrics = validation_rows(sweep_metrics).withColumnRenamed(
        "threshold", "best_threshold"
    )
    count_exprs = (f"coalesce({name}, 0) AS {name}" for name in decisions.COUNTS)
    joined = tuned_thresholds.join(holdout_metrics, [MODEL, "best_threshold"], "left")
    return decisions.with_quality(
        joined.selectExpr(*tuned_thresholds.columns, *count_exprs)
    )


def weekly_gini(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute the AUC and Gini for every week with both classes and write one CSV per model."""
    weekly_metrics = pin(
        ranking_power.valid_weekly_auc(_read_usable_scores(spark, data_dir))
    )
    Workspace(spark, out_dir).write_csv(
        "weekly_gini", weekly_metrics, [WEEK], per=MODEL
    )
    return weekly_metrics


def gini_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean weekly Gini, penalized for a negative slope and for volatility."""
    return ranking_power.compute_gini_stability(
        ranking_power.exact_auc_by_week(_read_usable_scores(spark, data_dir))
    )


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = decisions.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rank all models by AUC, with their classification and stability metrics.

    Writes the full report as CSV and the top-ranked model's row as JSON.
    """
    ranking = pin(
        decisions.rank_models(_read_usable_scores(spark, data_dir), threshold)
    )
    workspace = Workspace(spark, out_dir)
    workspace.write_csv("evaluation_report", ranking, ["auc_rank"])
    workspace.write_json(
        "evaluation_best_model", ranking.filter(F.col("auc_rank") == 1)
    )
    return ranking


def risk_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates per model and risk band.

    Unlabelled rows are included in a band's row count and mean score.
    """
    scores = (
        Inputs(spark, data_dir).read("score_log").filter(ranking_power.HAS_VALID_SCORE)
    )
    totals = aggregate(
        scores.withColumn("risk_band", risk_band(F.col("score"))),
        [MODEL, "risk_band"],
        "count(*) AS n",
        f"count(*) / sum(count(*)) OVER (PARTITION BY {MODEL}) AS share",
        "avg(score) AS mean_score",
        "count_if(label IN (0, 1)) AS labelled",
        "count_if(label = 1) AS defaults",
    )
    return totals.selectExpr("*", "try_divide(defaults, labelled) AS default_rate")


def _read_usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_power.filter_valid_scores(Inputs(spark, data_dir).read("score_log"))
