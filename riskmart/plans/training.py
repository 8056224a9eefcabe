"""Jobs that train credit default models and save them with their reports.

Every model is validated on a reproducible 20% of each class (rounded up) and trained on the rest.
Unless noted otherwise, a job returns each case with its split and its probability of default.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.bands import risk_band
from riskmart.learning import benchmarks, encoding, training
from riskmart.learning.growth import BoostingParams
from riskmart.learning.training import BoostedModel, TrainingSet
from riskmart.learning.trees import Ensemble
from riskmart.operators.ranking_power import exact_auc
from riskmart.operators.requests import REQUEST_ID
from riskmart.plans import stages as marts
from riskmart.plans.serving import store_answers
from riskmart.plans.stages import Mart, Stages
from riskmart.schema import KEY, PROBABILITY, WEEK
from riskmart.session import concurrently, small_frame
from riskmart.sources.workspace import Workspace

log = logging.getLogger(__name__)

MODEL_VERSION = "v0.1"
FINAL_MODEL = "feature_mart_model"

# Boosting hyperparameters. With balanced classes, 20 rows have a leaf weight of about 5.
BASE_SETTINGS = BoostingParams(
    rounds=300, learning_rate=0.05, max_depth=5, min_child_weight=5
)
STATIC_SETTINGS = BoostingParams(
    rounds=500, learning_rate=0.05, max_depth=6, min_child_weight=5
)
EARLY_STOP_SETTINGS = BoostingParams(
    rounds=800,
    learning_rate=0.03,
    max_depth=6,
    min_child_weight=5,
    row_share=0.85,
    column_share=0.85,
    l1=0.1,
    l2=1.0,
)
MART_SETTINGS = BoostingParams(
    rounds=500,
    learning_rate=0.04,
    max_depth=6,
    min_child_weight=10,
    row_share=0.85,
    column_share=0.85,
    l1=0.001,
    l2=1.0,
)

# The cumulative marts compared in the block study, each with its number of boosting rounds.
STUDY_MART_ROUNDS = (
    (marts.STATIC_MART, 800),
    (marts.PERSON_MART, 800),
    (marts.APPLPREV_MART, 800),
    (marts.BUREAU_B_MART, 800),
    (marts.LIGHT_BUREAU_MART, 500),
    (marts.FINAL_MART, 500),
)

SUMMARY_METRIC_TYPES = {
    "row_count": "bigint",
    "column_count": "int",
    "encoded_categorical_features": "int",
    "scale_pos_weight": "double",
    "validation_auc": "double",
    "validation_gini": "double",
}


def train_base_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: BoostingParams = BASE_SETTINGS,
) -> DataFrame:
    """Train the baseline model: boosted trees that use only decision date features."""
    stages = Stages(spark, data_dir, out_dir)
    data = TrainingSet.prepare(stages.base().store(), encoding.fit_native)
    (ensemble,) = data.boost({"base_model": balanced(settings, data)})
    return publish(stages.workspace, data, ensemble, "base_features").drop(WEEK)


def train_static_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: BoostingParams = STATIC_SETTINGS,
) -> DataFrame:
    """Train boosted trees on the static table, treating string columns as unordered categories."""
    stages = Stages(spark, data_dir, out_dir)
    data = TrainingSet.prepare(
        stages.mart(marts.STATIC_MART).store(), encoding.fit_native
    )
    (ensemble,) = data.boost({"static_model": balanced(settings, data)})
    return publish(stages.workspace, data, ensemble, marts.STATIC_MART.name).drop(WEEK)


def boost_with_early_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: BoostingParams = EARLY_STOP_SETTINGS,
    patience: int = training.EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Train on the static table with early stopping on validation AUC, keeping the best round."""
    stages = Stages(spark, data_dir, out_dir)
    data = TrainingSet.prepare(
        stages.mart(marts.STATIC_MART).store(), encoding.fit_native
    )
    ensemble, last_round = training.train_with_early_stopping(
        data, "boosted_native", balanced(settings, data), patience
    )
    predictions = publish(stages.workspace, data, ensemble, marts.STATIC_MART.name)
    round_columns = {
        "best_round": F.lit(len(ensemble.trees)),
        "last_round": F.lit(last_round),
    }
    return predictions.drop(WEEK).withColumns(round_columns)


def train_logistic(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train a class-balanced logistic regression benchmark on the static table."""
    return _run_benchmark(Stages(spark, data_dir, out_dir), benchmarks.fit_logistic)


def train_random_forest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train a class-balanced random forest benchmark on the static table."""
    return _run_benchmark(Stages(spark, data_dir, out_dir), benchmarks.fit_forest)


def train_final_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: BoostingParams = MART_SETTINGS,
) -> DataFrame:
    """Train the serving model: boosted trees on all features of the final mart."""
    return _train_and_publish(
        Stages(spark, data_dir, out_dir), marts.FINAL_MART, settings
    )


def train_full_bureau_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: BoostingParams = MART_SETTINGS,
) -> DataFrame:
    """Train boosted trees on the widest mart, which has all 85 bureau A contract features."""
    return _train_and_publish(
        Stages(spark, data_dir, out_dir), marts.FULL_BUREAU_MART, settings
    )


def boosting_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: BoostingParams = MART_SETTINGS,
) -> DataFrame:
    """Return the final model's validation AUC per boosting round, to show where it plateaus."""
    data, ensemble = _train(
        Stages(spark, data_dir, out_dir), marts.FINAL_MART, settings
    )
    return training.auc_per_round(data, ensemble).select(
        "round_no",
        (F.col("positives") + F.col("negatives")).alias("validation_rows"),
        F.col("auc").alias("validation_auc"),
        F.col("gini").alias("validation_gini"),
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: BoostingParams = MART_SETTINGS,
) -> DataFrame:
    """Rank the final model's features by normalized split gain and label their source blocks."""
    stages = Stages(spark, data_dir, out_dir)
    _, ensemble = _train(stages, marts.FINAL_MART, settings)
    feature = F.col("feature")
    source_block = F.when(feature.isin(stages.base().frame().columns), "base")
    for block in marts.FINAL_MART.blocks:
        source_block = source_block.when(feature.isin(block.columns), block.name)
    importances = training.compute_feature_importances(spark, ensemble).select(
        feature,
        source_block.otherwise("static").alias("block"),
        "importance",
        "importance_rank",
    )
    stages.workspace.write_csv("feature_importance", importances, ["importance_rank"])
    return importances


def block_study(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: tuple[tuple[Mart, int], ...] = STUDY_MART_ROUNDS,
) -> DataFrame:
    """Measure each data source's contribution: one row of validation metrics per cumulative mart.

    Each mart's columns are a subset of the last mart's, so the last mart is built once and all
    models share its split, its encoding and each pass over the data.
    """
    stages = Stages(spark, data_dir, out_dir)
    last_mart = study[-1][0]
    data = _mart_training_set(stages, last_mart)

    def build_settings(mart: Mart, rounds: int) -> BoostingParams:
        unused = {
            name
            for block in last_mart.blocks[len(mart.blocks) :]
            for name in block.columns
        }
        features = tuple(name for name in data.encoder.names if name not in unused)
        weights = data.classes.by_ratio
        return replace(
            MART_SETTINGS, rounds=rounds, features=features, class_weights=weights
        )

    def publish_and_summarize(
        stage_number: int, mart: Mart, ensemble: Ensemble
    ) -> tuple:
        publish(stages.workspace, data, ensemble, mart.name)
        summary = stages.workspace.read_summary(f"{ensemble.model_name}_summary")
        return (
            stage_number,
            mart.name,
            *(summary[name] for name in SUMMARY_METRIC_TYPES),
        )

    ensembles = data.boost(
        {f"{mart.name}_model": build_settings(mart, n) for mart, n in study}
    )
    publish_tasks = [
        partial(publish_and_summarize, index + 1, study[index][0], ensemble)
        for index, ensemble in enumerate(ensembles)
    ]
    ddl = ", ".join(
        ["stage int", "mart string", *map(" ".join, SUMMARY_METRIC_TYPES.items())]
    )
    return small_frame(spark, concurrently(spark, publish_tasks), ddl)


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: BoostingParams = MART_SETTINGS,
) -> DataFrame:
    """Build the mart, train and save the final model, then reload it and score the requests."""
    stages = Stages(spark, data_dir, out_dir)
    _train_and_publish(stages, marts.FINAL_MART, settings)
    reloaded_model = BoostedModel.load(stages.workspace.model(FINAL_MODEL).folder())
    return store_answers(stages.inputs, stages.workspace, reloaded_model.ensemble)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: BoostingParams = MART_SETTINGS,
) -> DataFrame:
    """Score all cases and valid requests with the saved final model, training it only if missing.

    Uses the feature list and category codes saved with the model, even if the current data would
    yield different dropped columns or codes. Unseen categories are treated as missing.
    """
    stages = Stages(spark, data_dir, out_dir)
    workspace = stages.workspace
    model_artifact = stages.workspace.model(FINAL_MODEL)
    if not model_artifact.exists():
        _train_and_publish(stages, marts.FINAL_MART, settings)
    model = BoostedModel.load(model_artifact.folder())
    feature_count = len(model.ensemble.feature_names)
    log.info("serving %s with %d features", model.ensemble.model_name, feature_count)
    scores = model.score(
        stages.with_history(stages.cases_with_static, marts.FINAL_MART)
    )
    banded_df = scores.withColumn("risk_band", risk_band(F.col(PROBABILITY)))
    cases, responses = concurrently(
        spark,
        [
            partial(
                workspace.table("portfolio_scores").replace,
                banded_df,
                model_name=FINAL_MODEL,
            ),
            partial(store_answers, stages.inputs, workspace, model.ensemble),
        ],
    )

    def tag_source(df: DataFrame, source: str, key: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "*").withColumnRenamed(
            key, "source_id"
        )

    cases = tag_source(cases, "case", KEY).withColumn(
        "model_features", F.lit(feature_count)
    )
    return tag_source(responses, "request", REQUEST_ID).unionByName(
        cases, allowMissingColumns=True
    )


def balanced(settings: BoostingParams, data: TrainingSet) -> BoostingParams:
    """Return a copy of ``settings`` that gives both classes the same total weight."""
    return replace(settings, class_weights=data.classes.balanced)


def save_model(workspace: Workspace, data: TrainingSet, ensemble: Ensemble) -> None:
    """Save a new version of the model under its name, including its feature list and encodings."""
    with workspace.model(ensemble.model_name).new_version() as version_dir:
        BoostedModel(data.encoder, ensemble).save(version_dir)


def publish(
    workspace: Workspace, data: TrainingSet, ensemble: Ensemble, dataset: str
) -> DataFrame:
    """Save a model with its predictions and feature importances, writing the summary last."""
    name = ensemble.model_name
    importances = training.compute_feature_importances(workspace.spark, ensemble)
    predictions, *_ = concurrently(
        workspace.spark,
        [
            partial(
                workspace.table(f"{name}_predictions").replace, data.predict(ensemble)
            ),
            partial(save_model, workspace, data, ensemble),
            partial(
                workspace.write_csv,
                f"{name}_importances",
                importances,
                ["importance_rank"],
            ),
        ],
    )
    metrics = exact_auc(training.validation_scores(predictions, name)).first()
    log.info("%s has a validation AUC of %s", name, metrics.auc)
    encoding_rules = data.encoder.only(ensemble.feature_names).rules
    summary = {
        "model": "boosted_trees",
        "version": MODEL_VERSION,
        "dataset": dataset,
        "row_count": data.classes.rows + metrics.positives + metrics.negatives,
        "column_count": len(encoding_rules) + 2,
        "encoded_categorical_features": sum(rule.is_text for rule in encoding_rules),
        "scale_pos_weight": data.classes.by_ratio[1],
        "validation_auc": metrics.auc,
        "validation_gini": metrics.gini,
    }
    workspace.write_summary(f"{name}_summary", summary)
    return predictions


def _mart_training_set(stages: Stages, mart: Mart) -> TrainingSet:
    # Materialize the static mart first: the category codes and the requested mart both read it.
    stages.mart(marts.STATIC_MART).store()
    store_tasks = [stages.mart(mart).store, stages.category_codes().store]
    mart_df, codes_df = concurrently(stages.spark, store_tasks)
    return TrainingSet.prepare(
        mart_df, partial(encoding.ordinal_encoder, dictionary=codes_df)
    )


def _train(
    stages: Stages, mart: Mart, settings: BoostingParams
) -> tuple[TrainingSet, Ensemble]:
    data = _mart_training_set(stages, mart)
    weighted_settings = replace(settings, class_weights=data.classes.by_ratio)
    return data, *data.boost({f"{mart.name}_model": weighted_settings})


def _train_and_publish(
    stages: Stages, mart: Mart, settings: BoostingParams
) -> DataFrame:
    return publish(stages.workspace, *_train(stages, mart, settings), mart.name).drop(
        WEEK
    )


def _run_benchmark(stages: Stages, fit: Callable) -> DataFrame:
    data = TrainingSet.prepare(
        stages.mart(marts.STATIC_MART).store(), encoding.fit_standard
    )
    return benchmarks.predict(data, fit(data)).drop(WEEK)
