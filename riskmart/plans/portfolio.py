"""Jobs that batch-score every case in the portfolio from the raw tables using stored models."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.bands import risk_band
from riskmart.functions.expressions import constant_array
from riskmart.learning.encoding import ordinal_encoder
from riskmart.learning.explanation import explain
from riskmart.learning.trees import Ensemble, load_ensemble_groups
from riskmart.operators.decisions import DEFAULT_THRESHOLD, rank_models
from riskmart.operators.drift import weekly_psi
from riskmart.plans.serving import SERVED_MODEL, load_model
from riskmart.plans.stages import FINAL_MART, Stages
from riskmart.schema import KEY, MODEL, PROBABILITY, TARGET, WEEK, week_or_null
from riskmart.session import pin

BASELINE_WEEKS = 52


def score_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Store the probability of default and the risk band of every case."""
    stages = Stages(spark, data_dir, out_dir)
    model = load_model(stages.inputs, model_name)
    scores = score_cases(*_load_mart_and_codes(stages), model)
    return stages.workspace.table("portfolio_scores").replace(
        scores, model_name=model_name
    )


def explain_portfolio_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Store each feature's contribution to each case's log-odds, relative to the portfolio mean."""
    stages = Stages(spark, data_dir, out_dir)
    model = load_model(stages.inputs, model_name)
    explanations = explain(
        *_encode_model_inputs(*_load_mart_and_codes(stages), model.used_features()),
        model,
    )
    return stages.workspace.table("score_explanations").replace(
        explanations, model_name=model_name
    )


def monitor_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    baseline_weeks: int = BASELINE_WEEKS,
) -> DataFrame:
    """Store the weekly drift (PSI) of each feature and the score against the baseline weeks."""
    stages = Stages(spark, data_dir, out_dir)
    model = load_model(stages.inputs, model_name)
    mart, codes = _load_mart_and_codes(stages)
    base = stages.base().frame()
    mart_with_raw = mart.selectExpr("*", "struct(*) AS raw")
    encoded_df, input_columns = _encode_model_inputs(
        mart_with_raw, codes, model.used_features()
    )
    cases = encoded_df.select(
        "raw.*", model.probability(input_columns).alias(PROBABILITY)
    )
    if WEEK not in cases.columns:
        cases = cases.join(base.select(KEY, week_or_null(base)), KEY)
    feature_names = [
        name for name in cases.columns if name not in (*base.columns, WEEK)
    ]
    report = weekly_psi(pin(cases), feature_names, baseline_weeks)
    return stages.workspace.table("drift_report").replace(report, model_name=model_name)


def backtest_stored_models(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rank all stored models against the portfolio's observed outcomes. The mart is built once."""
    scores = _score_all_models(Stages(spark, data_dir, out_dir))
    return rank_models(scores.withColumnRenamed(TARGET, "label"), threshold)


def band_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Count cases and defaults per risk band transition from each other model to the served one."""
    stages = Stages(spark, data_dir, out_dir)
    scores = _score_all_models(stages, beside=load_model(stages.inputs, model_name))
    case_count = F.count("*")
    default_count = F.count_if(F.col(TARGET) == 1)
    transitions = scores.groupBy(
        F.col(MODEL).alias("old_model"),
        risk_band(F.col("score")).alias("old_band"),
        risk_band(F.col("score_beside")).alias("new_band"),
    )
    default_rate = (default_count / case_count).alias("default_rate")
    return transitions.agg(
        case_count.alias("cases"), default_count.alias("defaults"), default_rate
    )


def score_cases(mart: DataFrame, codes: DataFrame, model: Ensemble) -> DataFrame:
    """Return the probability of default and risk band of each case in a batch or streaming mart."""
    encoded_df, input_columns = _encode_model_inputs(mart, codes, model.used_features())
    scores = encoded_df.select(KEY, model.probability(input_columns).alias(PROBABILITY))
    return scores.withColumn("risk_band", risk_band(F.col(PROBABILITY)))


def _load_mart_and_codes(stages: Stages) -> tuple[DataFrame, DataFrame]:
    codes = stages.category_codes().store()
    return stages.mart(FINAL_MART).frame(), codes


def _score_all_models(stages: Stages, beside: Ensemble | None = None) -> DataFrame:
    """Return the target, week and score per case and stored model, scoring the models in groups.

    The reference model ``beside`` is scored into the ``score_beside`` column instead of rows.
    """
    model_store = stages.inputs.read("model_store")
    split_features = model_store.selectExpr(
        "explode(flatten(trees).feature)"
    ).distinct()
    used_features = {name for (name,) in split_features.collect()}
    mart, codes = _load_mart_and_codes(stages)
    encoded_df, input_columns = _encode_model_inputs(mart, codes, used_features)
    cases = pin(
        encoded_df.select(
            F.struct(TARGET, week_or_null(encoded_df)).alias("outcome"), *input_columns
        )
    )
    if beside:
        model_store = model_store.filter(F.col(MODEL) != beside.model_name)
        outcome_with_score = F.col("outcome").withField(
            "score_beside", beside.probability(input_columns)
        )
        cases = cases.withColumn("outcome", outcome_with_score)

    def score_model_group(models: dict[str, Ensemble]) -> DataFrame:
        scores = F.array(
            *(model.probability(input_columns) for model in models.values())
        )
        wide_df = pin(
            cases.select("outcome.*", scores.cast("array<double>").alias("scores"))
        )
        exploded_scores = F.explode(
            F.map_from_arrays(constant_array(models, "string"), "scores")
        )
        return wide_df.select("*", exploded_scores.alias(MODEL, "score")).drop("scores")

    return reduce(
        DataFrame.union, map(score_model_group, load_ensemble_groups(model_store))
    )


def _encode_model_inputs(
    mart: DataFrame, codes: DataFrame, used_features: Collection[str]
) -> tuple[DataFrame, list[str]]:
    """Encode only the features used in tree splits, in double precision."""
    encoder = ordinal_encoder(mart, codes, number_type="double").only(used_features)
    return encoder.encode(mart), encoder.names
