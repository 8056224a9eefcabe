"""Jobs that build a feature block with one row per case from a single data source."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import blocks
from riskmart.operators.blocks import FeatureBlock
from riskmart.operators.rollup import roll_up_per_chunk
from riskmart.plans.stages import Stages
from riskmart.schema import CHUNK, KEY, DataError


def base_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write every case with the year, month and weekday of its decision date.

    A malformed date yields nulls in all three columns, or fails the job if ``strict`` is set.
    Null dates are always allowed.
    """
    return Stages(spark, data_dir, out_dir).base(strict).store()


def person_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write household size, income, children and contact features for cases with person records."""
    return Stages(spark, data_dir, out_dir).block(blocks.PERSON).store()


def applprev_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write amount, debt, term and arrears features from each client's previous applications."""
    return Stages(spark, data_dir, out_dir).block(blocks.APPLPREV).store()


def bureau_b_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write features for every case with bureau B contract or payment records."""
    return Stages(spark, data_dir, out_dir).block(blocks.BUREAU_B).store()


def bureau_a1_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the max, mean and sum of all 28 bureau A contract measures.

    Each mean is the unweighted average of the case's per-file means. The written block has one
    column per feature; the returned DataFrame packs each measure as a ``[max, mean, sum]`` array.
    """
    features = _store_bureau_a(Stages(spark, data_dir, out_dir), blocks.BUREAU_A1)
    return _pack_contract_measures(features, KEY)


def bureau_a1_file_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bureau A contract features per case and file, to trace values to their source file."""
    contracts = Stages(spark, data_dir).histories(blocks.BUREAU_A1)["bureau_a_1"]
    per_file = roll_up_per_chunk(contracts, blocks.BUREAU_A1.sources["bureau_a_1"])
    return _pack_contract_measures(per_file, KEY, CHUNK)


def bureau_a1_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled means of bureau A contract measures, weighting rows (not files) equally."""
    return Stages(spark, data_dir).block(blocks.BUREAU_A1_POOLED).frame()


def bureau_a1_light_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the max and sum of the 16 debt and arrears measures in bureau A contracts."""
    return _store_bureau_a(Stages(spark, data_dir, out_dir), blocks.BUREAU_A1_LIGHT)


def bureau_a2_light_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the max, mean of file means, and sum of arrears and collateral in bureau A payments."""
    return _store_bureau_a(Stages(spark, data_dir, out_dir), blocks.BUREAU_A2_LIGHT)


def _store_bureau_a(stages: Stages, block: FeatureBlock) -> DataFrame:
    for table_name, history in stages.histories(block).items():
        if history.isEmpty():
            raise DataError(f"{table_name} has no chunk")
    return stages.block(block).store()


def _pack_contract_measures(features: DataFrame, *key: str) -> DataFrame:
    prefixes = [f"bureau_a1_{measure}" for measure in blocks.BUREAU_A1_MEASURES]
    return features.selectExpr(
        *key,
        "bureau_a1_record_count",
        *(
            f"array({prefix}_max, {prefix}_mean, {prefix}_sum) AS {prefix}"
            for prefix in prefixes
        ),
    )
