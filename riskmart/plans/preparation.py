"""Jobs that fit and apply feature encodings for the models.

Medians, standard deviations and frequencies are fitted only on the training set of the hash split,
to prevent data leakage from the validation set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.numbers import parse_number
from riskmart.learning import encoding
from riskmart.operators import categories, medians, merging
from riskmart.operators.splits import hash_split, training_rows
from riskmart.plans.stages import FINAL_MART, Stages
from riskmart.schema import CATEGORICAL, KEY, NUMERIC, SPLIT, feature_columns
from riskmart.session import small_frame
from riskmart.sources.tables import Inputs
from riskmart.sources.workspace import Workspace


def category_codes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the ordinal code and frequency of every value in the mart's categorical columns."""
    return Stages(spark, data_dir, out_dir).category_codes().store()


def training_matrix(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Encode the final mart for the boosted models as ordinal codes, 0/1 flags and 32-bit floats.

    As in the mart jobs, dropped columns are returned as null and history blocks as arrays.
    """
    stages = Stages(spark, data_dir, out_dir)
    codes = stages.category_codes().store()
    mart = stages.mart(FINAL_MART).frame()
    matrix = encoding.ordinal_encoder(mart, codes).encode(mart)
    static_encoder = encoding.ordinal_encoder(stages.cases_with_static, codes)
    static_schema = static_encoder.encoded_schema(stages.cases_with_static.schema)
    return merging.pack_blocks(
        merging.restore_dropped_columns(matrix, static_schema), FINAL_MART.blocks
    )


def coerce_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse years employed as a number. Invalid values are flagged and nulled instead of failing."""
    source_column = "yearsemployed_125t"
    static_df = Inputs(spark, data_dir).read("case_static")
    return static_df.selectExpr(
        KEY,
        f"{parse_number(source_column)} AS years_employed",
        f"{source_column} IS NOT NULL AND years_employed IS NULL AS unparsable",
    )


def numeric_fill_stats(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store each numeric static column's exact median and post-imputation standard deviation."""
    static_df = _static_with_split(spark, data_dir)
    stats = medians.fill_stats(
        training_rows(static_df), feature_columns(static_df, NUMERIC)
    )
    ddl = "feature string, value_count bigint, median_value double, std_value double"
    table = Workspace(spark, out_dir).table("numeric_fill_stats")
    return table.replace(small_frame(spark, stats, ddl).coalesce(1))


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric static columns with the median and scale them to unit variance."""
    static_df = _static_with_split(spark, data_dir)
    encoder = encoding.fit_scaling(
        training_rows(static_df), feature_columns(static_df, NUMERIC)
    )
    return encoder.encode(static_df.select(KEY, SPLIT, *encoder.names))


def approx_mart_medians(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate the median of each numeric feature in the final mart, without shuffling values."""
    mart = Stages(spark, data_dir, out_dir).mart(FINAL_MART).frame()
    return medians.estimate_medians(mart, feature_columns(mart, NUMERIC))


def category_frequencies(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store category frequencies per column, flagging the mode and rare values (under 50 rows)."""
    static_df = _static_with_split(spark, data_dir)
    frequencies = categories.frequencies(
        training_rows(static_df), feature_columns(static_df, CATEGORICAL)
    )
    return Workspace(spark, out_dir).table("category_frequencies").replace(frequencies)


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each row's static categoricals as a sparse vector (size and active indices)."""
    static_df = _static_with_split(spark, data_dir)
    encoder = encoding.fit_one_hot(
        training_rows(static_df), feature_columns(static_df, CATEGORICAL)
    )
    return encoder.encode(static_df).select(
        KEY,
        SPLIT,
        F.lit(encoder.slot_count).alias("slot_count"),
        encoder.active_slots().alias("active_slots"),
    )


def _static_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("case_static").withColumn(SPLIT, hash_split())
