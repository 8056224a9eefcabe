"""Jobs for train/validation splitting, sampling and class weighting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.operators import splits
from riskmart.operators.splits import SEED
from riskmart.schema import KEY, SPLIT, TARGET, WEEK
from riskmart.sources.tables import Inputs
from riskmart.sources.workspace import Workspace

SAMPLE_SIZE = 3000


def split_stratified(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign each case to a split, holding out exactly 20% of each class (rounded up)."""
    cases = Inputs(spark, data_dir).read("case_base")
    return cases.select(KEY, TARGET, splits.stratified_split(cases, seed).alias(SPLIT))


def split_hash(spark: SparkSession, data_dir: str, *, seed: int = SEED) -> DataFrame:
    """Split cases by hash, so assignments are portable and stay stable as new cases arrive."""
    cases = Inputs(spark, data_dir).read("case_base")
    bucket = splits.hash_bucket(seed).alias("hash_bucket")
    return cases.select(KEY, TARGET, bucket, splits.hash_split(seed).alias(SPLIT))


def split_audit(spark: SparkSession, data_dir: str, *, seed: int = SEED) -> DataFrame:
    """Report the weekly size and default rate of the hash split's train and validation sets."""
    cases_with_week = (
        Inputs(spark, data_dir).read("case_base").filter(F.col(WEEK).isNotNull())
    )
    case_count = F.count("*")
    default_count = F.count_if(F.col(TARGET) == 1)
    return cases_with_week.groupBy(WEEK, splits.hash_split(seed).alias(SPLIT)).agg(
        case_count.alias("cases"),
        default_count.alias("defaults"),
        (default_count / case_count).alias("default_rate"),
        (case_count / F.sum(case_count).over(Window.partitionBy(WEEK))).alias(
            "share_of_week"
        ),
    )


def sample_stratified(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Write a sample stratified by class and return all cases with a ``sampled`` flag."""
    cases = Inputs(spark, data_dir).read("case_base")
    is_sampled = splits.stratified_sample(cases, size, seed)
    Workspace(spark, out_dir).table("case_sample").replace(cases.filter(is_sampled))
    return cases.select(KEY, TARGET, is_sampled.alias("sampled"))


def class_weights(spark: SparkSession, data_dir: str, *, seed: int = SEED) -> DataFrame:
    """Compute balanced and ratio-based class weights for each training case of the hash split."""
    cases = (
        Inputs(spark, data_dir)
        .read("case_base")
        .withColumn(SPLIT, splits.hash_split(seed))
    )
    train_df = splits.training_rows(cases)
    counts = splits.ClassCounts.of(train_df)
    return train_df.select(
        KEY,
        TARGET,
        splits.value_by_class((counts.negatives, counts.positives))
        .cast("bigint")
        .alias("class_rows"),
        splits.value_by_class(counts.balanced).alias("balanced_weight"),
        splits.value_by_class(counts.by_ratio).alias("ratio_weight"),
    )
