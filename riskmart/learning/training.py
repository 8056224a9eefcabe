"""Train, evaluate and save credit default models from a data mart."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.learning.boosting import Boosting
from riskmart.learning.encoding import Encoder, FeatureKind
from riskmart.learning.growth import BoostingParams
from riskmart.learning.pace import TaskLimits
from riskmart.learning.pooling import pooled_scores
from riskmart.learning.trees import Ensemble, load_ensembles
from riskmart.operators import splits
from riskmart.operators.categories import RARE_COUNT_THRESHOLD
from riskmart.operators.ranking_power import exact_auc
from riskmart.schema import KEY, MODEL, PROBABILITY, SPLIT, TARGET, WEEK, week_or_null
from riskmart.session import pin, small_frame, spread
from riskmart.sources.files import Location

EARLY_STOPPING_ROUNDS = 50
RARE_TOKEN = "__RARE__"

# Preserves the original week, since encoding may impute and scale it.
_RAW_WEEK_COLUMN = "plain_week"
_MIN_PARTITION_ROWS = 1000


@dataclass(frozen=True)
class TrainingSet:
    """All cases of a mart, encoded and assigned to the training or validation split."""

    matrix: DataFrame
    encoder: Encoder

    @classmethod
    def prepare(
        cls,
        mart_df: DataFrame,
        fit_encoder: Callable[[DataFrame], Encoder],
        seed: int = splits.SEED,
        sample_size: int | None = None,
    ) -> "TrainingSet":
        """Hold out a stratified 20%, fit the encoder on the training split, and encode all rows.

        If ``sample_size`` is set, draw a stratified sample first, for quick experiments.
        """
        if sample_size is not None:
            mart_df = mart_df.filter(
                splits.stratified_sample(mart_df, sample_size, seed)
            )
        cases_df = mart_df.withColumn(SPLIT, splits.stratified_split(mart_df, seed))
        encoder = fit_encoder(splits.training_rows(cases_df))
        cases_df = spread(cases_df, cases_df.count() // _MIN_PARTITION_ROWS)
        return cls(
            pin(
                encoder.encode(
                    cases_df.withColumn(_RAW_WEEK_COLUMN, week_or_null(cases_df))
                )
            ),
            encoder,
        )

    @property
    def training(self) -> DataFrame:
        """The training split."""
        return splits.training_rows(self.matrix)

    @property
    def validation(self) -> DataFrame:
        """The validation split."""
        return splits.validation_rows(self.matrix)

    @cached_property
    def classes(self) -> splits.ClassCounts:
        """The class counts of the training split."""
        return splits.ClassCounts.of(self.training)

    def boosting(
        self, models: Mapping[str, BoostingParams], limits: TaskLimits = TaskLimits()
    ) -> Boosting:
        """Start training boosted models on the training split."""
        return Boosting(self.training, self.encoder.rules, models, limits)

    def boost(self, models: Mapping[str, BoostingParams]) -> list[Ensemble]:
        """Train boosted models to completion, sharing passes over the data."""
        with self.boosting(models) as boosting:
            boosting.run()
            return [boosting.ensemble(name) for name in models]

    def predict(self, ensemble: Ensemble) -> DataFrame:
        """Predict the probability of default for every case."""
        return select_predictions(self.matrix, ensemble.probability(self.encoder.names))


@dataclass(frozen=True)
class BoostedModel:
    """A boosted tree ensemble and the encoder that it was trained with."""

    encoder: Encoder
    ensemble: Ensemble

    def score(self, mart_df: DataFrame) -> DataFrame:
        """Predict each case's probability of default. Missing feature columns are set to null."""
        missing_columns = {
            name: F.lit(None)
            for name in self.encoder.names
            if name not in mart_df.columns
        }
        probability = self.ensemble.probability(self.encoder.names).alias(PROBABILITY)
        return self.encoder.encode(mart_df.withColumns(missing_columns)).select(
            KEY, probability
        )

    def save(self, model_dir: Location) -> None:
        """Save the model to a new directory. Its ``trees`` can be added to a model store."""
        self.ensemble.to_frame(model_dir.spark).write.parquet(
            (model_dir / "trees").path
        )
        self.encoder.only(self.ensemble.feature_names).save(model_dir / "encoder")

    @classmethod
    def load(cls, model_dir: Location) -> "BoostedModel":
        """Load a model written by :meth:`save`."""
        (ensemble,) = load_ensembles(
            model_dir.spark.read.parquet((model_dir / "trees").path)
        ).values()
        return cls(Encoder.load(model_dir / "encoder"), ensemble)


def select_predictions(encoded_df: DataFrame, probability: Column) -> DataFrame:
    """Select the key, target, split, predicted probability and raw week of a training set."""
    week = F.col(_RAW_WEEK_COLUMN).alias(WEEK)
    return encoded_df.select(KEY, TARGET, SPLIT, probability.alias(PROBABILITY), week)


def validation_scores(predictions_df: DataFrame, model_name: str) -> DataFrame:
    """Convert validation rows of :func:`select_predictions` to the evaluation operators' schema."""
    return splits.validation_rows(predictions_df).select(
        F.lit(model_name).alias(MODEL),
        WEEK,
        F.col(TARGET).alias("label"),
        F.col(PROBABILITY).alias("score"),
    )


def auc_per_round(
    dataset: TrainingSet, ensemble: Ensemble, first_round: int = 1
) -> DataFrame:
    """Compute the exact validation AUC after each round, evaluating each tree only once."""
    staged_probabilities = ensemble.staged_probabilities(
        dataset.encoder.names, first_round
    )
    scores_df = pooled_scores(dataset.validation, staged_probabilities)
    return exact_auc(
        scores_df.withColumn("round_no", F.col("position") + first_round), ["round_no"]
    )


def train_with_early_stopping(
    dataset: TrainingSet,
    model_name: str,
    params: BoostingParams,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> tuple[Ensemble, int]:
    """Train until the validation AUC has not improved for ``patience`` rounds.

    Returns:
        The model truncated to the first round with the highest AUC, and the last round trained.
    """
    best_round, best_auc, last_round = 1, -1.0, 0
    with dataset.boosting({model_name: params}) as boosting:
        # Training can't stop before the target round, so evaluate all rounds up to it in one batch.
        while last_round < (target_round := min(best_round + patience, params.rounds)):
            boosting.run(
                until=lambda target_round=target_round: boosting.rounds(model_name)
                >= target_round
            )
            auc_df = auc_per_round(
                dataset, boosting.ensemble(model_name), last_round + 1
            )
            for round_no, auc in sorted(
                auc_df.select("round_no", F.zeroifnull("auc")).collect()
            ):
                if auc > best_auc:
                    best_round, best_auc = round_no, auc
            last_round = target_round
        return boosting.ensemble(model_name).first(best_round), last_round


def compute_feature_importances(spark: SparkSession, ensemble: Ensemble) -> DataFrame:
    """Return each feature's share of the model's total split gain, and its rank."""
    gains = Counter(dict.fromkeys(ensemble.feature_names, 0.0))
    for node in ensemble.splits():
        gains[node.feature] += node.gain
    total_gain = gains.total() or 1.0
    ranked = sorted((-gain / total_gain, name) for name, gain in gains.items())
    rows = [
        (name, abs(share), rank) for rank, (share, name) in enumerate(ranked, start=1)
    ]
    return small_frame(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def indicator_importances(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Return gain importances with a row for each one-hot indicator, named 'feature=category'."""
    gains = Counter(
        {(rule.name, -1): 0.0 for rule in model.encoder.of_kind(FeatureKind.NUMBER)}
    )
    for node in model.ensemble.splits():
        gains[
            node.feature, node.yes_categories[0] if node.yes_categories else -1
        ] += node.gain
    total_gain = gains.total() or 1.0
    rows = [(name, code, gain / total_gain) for (name, code), gain in gains.items()]
    importances_df = small_frame(
        spark, rows, "feature string, code int, importance double"
    )
    category = F.when(F.col("row_count") < RARE_COUNT_THRESHOLD, RARE_TOKEN).otherwise(
        F.col("category")
    )
    indicators_df = model.encoder.dictionary.select(
        "feature", "code", category.alias("category")
    )
    return importances_df.join(
        indicators_df.distinct(), ["feature", "code"], "full"
    ).select(
        F.concat_ws("=", "feature", "category").alias("feature"),
        F.coalesce("importance", F.lit(0.0)).alias("importance"),
    )
