"""Ranking metrics for default scores: AUC, Gini, ROC curves and weekly stability.

The metrics expect valid scores: rows with a ``label`` of 0 or 1 and a non-null, non-NaN ``score``.
Tied scores are aggregated before sorting, so they can't cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmart.functions.expressions import (
    aggregate,
    array_of,
    partial_aggregate,
    replace_columns,
)
from riskmart.functions.numbers import double_literal
from riskmart.operators.ordering import (
    RANGE_COLUMN,
    assign_ranges,
    partition_by_range,
    with_running_sums,
    cumulative_window,
)
from riskmart.schema import MODEL, WEEK

# Stability metric penalty weights for a negative slope and for the residual standard deviation.
FALLING_TREND_WEIGHT = 88.0
SCATTER_WEIGHT = 0.5

ROC_STEPS = 100

HAS_VALID_SCORE = "score IS NOT NULL AND NOT isnan(score)"
LABEL_COUNTS = ("count_if(label = 1) AS positives", "count_if(label = 0) AS negatives")
# AUC rescaled so that a random ranking is 0 and a perfect ranking is 1.
GINI = "2 * auc - 1 AS gini"

# Number of evenly spaced quantiles per class. Including the sketch's rank error, the estimated
# score CDF is within 0.001 of the true CDF, which keeps the AUC error within 0.002.
_QUANTILES = 1000
_SKETCH_SIZE = 12_000


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a non-null, non-NaN score."""
    return scores.filter(f"label IN (0, 1) AND {HAS_VALID_SCORE}")


def count_labels_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per group and score.

    The exact metrics accept these pre-aggregated counts in place of raw scores.
    """
    is_aggregated = "label" not in scores.columns
    sum_exprs = ("sum(positives) AS positives", "sum(negatives) AS negatives")
    return aggregate(
        scores, [*by, "score"], *(sum_exprs if is_aggregated else LABEL_COUNTS)
    )


def exact_auc(scores: DataFrame, by: Sequence[str] = (MODEL,)) -> DataFrame:
    """Compute the class counts, exact AUC and Gini per group.

    Tied pairs count as 0.5, and single-class groups get a null AUC and Gini. Concordant pairs are
    counted within score ranges, then across ranges from their totals, so pairs are never
    materialized and no task processes an entire group.
    """
    partitioned = partition_by_range(
        assign_ranges(count_labels_by_score(scores, by), by, "score")
    )
    per_range = _count_concordant_pairs(
        _with_tie_credit(partitioned), [*by, RANGE_COLUMN], "score"
    )
    return _with_auc(_count_concordant_pairs(per_range, by, RANGE_COLUMN))


def roc_curve(scores: DataFrame) -> DataFrame:
    """Return one ROC point per model and distinct score, for models with both classes."""
    counts = with_running_sums(
        count_labels_by_score(scores, [MODEL]),
        [MODEL],
        "score",
        ["positives", "negatives"],
    )
    return counts.filter("total_positives > 0 AND total_negatives > 0").selectExpr(
        MODEL,
        "score AS threshold",
        "total_positives - running_positives + positives AS tp",
        "total_negatives - running_negatives + negatives AS fp",
        "tp / total_positives AS tpr",
        "fp / total_negatives AS fpr",
    )


def exact_auc_by_week(scores: DataFrame) -> DataFrame:
    """Compute :func:`exact_auc` per model and week. Null weeks get a null AUC and Gini."""
    weekly_metrics = exact_auc(scores, [MODEL, WEEK])
    return replace_columns(
        weekly_metrics,
        {name: f"nvl2({WEEK}, {name}, NULL)" for name in ("auc", "gini")},
    )


def valid_weekly_auc(scores: DataFrame) -> DataFrame:
    """Return the AUC, Gini and row count per model and week, for weeks with both classes."""
    weekly_metrics = exact_auc_by_week(scores).filter("auc IS NOT NULL")
    return weekly_metrics.selectExpr(
        MODEL, WEEK, "auc", "gini", "positives + negatives AS n"
    )


def compute_gini_stability(weekly_metrics: DataFrame) -> DataFrame:
    """Compute each model's mean weekly Gini, penalized for a negative slope and for volatility.

    The slope and residual standard deviation come from a least-squares fit over the weeks with a
    non-null Gini. The metrics are null if there are fewer than two such weeks.
    """
    slope = f"regr_slope(gini, {WEEK}) OVER (PARTITION BY {MODEL}) AS slope"
    residual_std = f"if(count(gini) = 2, 0, stddev_pop(gini - slope * {WEEK}))"
    trend_stats = aggregate(
        weekly_metrics.selectExpr("*", slope),
        [MODEL],
        "count(gini) AS week_count",
        "if(count(gini) >= 2, avg(gini), NULL) AS mean_weekly_gini",
        "max(slope) AS gini_slope",
        f"if(count(gini) >= 2, {residual_std}, NULL) AS gini_residual_std",
    )
    return trend_stats.selectExpr(
        MODEL,
        "week_count",
        f"mean_weekly_gini + {double_literal(FALLING_TREND_WEIGHT)} * least(gini_slope, 0)"
        f" - {double_literal(SCATTER_WEIGHT)} * gini_residual_std AS stability_metric",
        "mean_weekly_gini",
        "gini_slope",
        "gini_residual_std",
    )


def estimated_auc(scores: DataFrame) -> DataFrame:
    """Estimate each model's AUC to within 0.002. Only quantile sketches are shuffled."""
    class_count_exprs = (
        f"max(if(label = {label}, row_count, 0)) OVER (PARTITION BY {MODEL}) AS class_{label}"
        for label in (0, 1)
    )
    by = [MODEL, "class_0", "class_1"]
    class_quantiles = _class_quantiles(scores).selectExpr("*", *class_count_exprs)
    points = class_quantiles.selectExpr(*by, "label", "explode(quantiles) AS score")
    return _with_auc(
        _count_concordant_pairs(
            _with_tie_credit(count_labels_by_score(points, by)), by, "score"
        )
    ).selectExpr(
        MODEL,
        "class_1 AS positives",
        "class_0 AS negatives",
        "auc AS approx_auc",
        "gini AS approx_gini",
    )


def estimated_roc_curve(scores: DataFrame) -> DataFrame:
    """Estimate the highest TPR at each 1% step of the FPR, for each model with both classes."""
    class_quantiles = aggregate(
        _class_quantiles(scores),
        [MODEL],
        "max_by(quantiles, label) AS defaulted",
        "min_by(quantiles, label) AS paid",
        "count(*) AS labels",
    ).filter("labels = 2")
    fpr_grid = class_quantiles.selectExpr(
        "*", f"explode(sequence(0, {ROC_STEPS})) AS step"
    )
    threshold = f"get(paid, {_QUANTILES - 1} - step * {_QUANTILES // ROC_STEPS})"
    true_positives = f"size(filter(defaulted, score -> score > {threshold}))"
    return fpr_grid.selectExpr(
        MODEL,
        "step",
        f"step / {ROC_STEPS} AS fpr",
        f"if(step = {ROC_STEPS}, 1, {true_positives} / {_QUANTILES}) AS approx_tpr",
    )


def _with_tie_credit(counts: DataFrame) -> DataFrame:
    return counts.selectExpr("*", "positives / 2 * negatives AS wins")


def _count_concordant_pairs(
    buckets: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge ordered score buckets, pairing each bucket's positives with all lower negatives.

    The pair count ``wins`` is a double because it would overflow a bigint at a few billion rows.
    """
    return aggregate(
        buckets.selectExpr(
            "*",
            f"sum(negatives) {cumulative_window(by, order_col)} - negatives AS beaten",
        ),
        by,
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        "sum(wins + double(positives) * beaten) AS wins",
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    auc = "try_divide(wins, double(positives) * negatives) AS auc"
    return totals.selectExpr("* EXCEPT (wins)", auc, GINI)


def _class_quantiles(scores: DataFrame) -> DataFrame:
    midpoints = array_of(f"{(rank + 0.5) / _QUANTILES}D" for rank in range(_QUANTILES))
    sketch = f"kll_sketch_agg_double(double(score), {_SKETCH_SIZE}) AS sketch"
    merged_sketch = f"kll_merge_agg_double(sketch, {_SKETCH_SIZE})"
    return aggregate(
        partial_aggregate(scores, [MODEL, "label"], "count(*) AS row_count", sketch),
        [MODEL, "label"],
        "sum(row_count) AS row_count",
        f"kll_sketch_get_quantile_double({merged_sketch}, {midpoints}) AS quantiles",
    )
