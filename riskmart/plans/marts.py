"""Jobs that build the training marts, each with exactly one row per base case.

A stored mart has one column per feature and excludes static columns that are over 95% null. The
returned DataFrame has a fixed schema: dropped columns are restored as all-null, and the wide marts
(bureau B onwards) pack each history block into one array ordered by column name.
"""

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import merging
from riskmart.plans import stages as marts
from riskmart.plans.stages import Mart, Stages
from riskmart.session import concurrently


def static_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the initial training table: calendar features and static features at decision time."""
    return _store_mart(Stages(spark, data_dir, out_dir), marts.STATIC_MART)


def merge_person(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the static mart with the person block. Missing incomes and child counts stay null."""
    return _store_mart(Stages(spark, data_dir, out_dir), marts.PERSON_MART)


def merge_applprev(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the mart with previous-application features added, zero-filled for new clients."""
    return _store_mart(Stages(spark, data_dir, out_dir), marts.APPLPREV_MART)


def merge_bureau_b(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the mart with bureau B features added, zero-filled for the many unmatched cases."""
    return _store_packed_mart(Stages(spark, data_dir, out_dir), marts.BUREAU_B_MART)


def merge_bureau_a1(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the widest mart, a separate variant with all 85 bureau A contract features."""
    return _store_packed_mart(Stages(spark, data_dir, out_dir), marts.FULL_BUREAU_MART)


def merge_bureau_a1_light(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the mart with the debt and arrears features of bureau A contracts added."""
    return _store_packed_mart(Stages(spark, data_dir, out_dir), marts.LIGHT_BUREAU_MART)


def feature_mart(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store every feature block and then the final mart, in one restartable run.

    Required columns are validated before anything is computed. A rerun with the same ``out_dir``
    reuses completed stages whose input files haven't changed.
    """
    stages = Stages(spark, data_dir, out_dir)
    stages.inputs.read_all(marts.FINAL_MART.tables)
    for block in marts.FINAL_MART.blocks:
        stages.histories(block)
    upstream_stages = [
        stages.mart(marts.STATIC_MART),
        *map(stages.block, marts.FINAL_MART.blocks),
    ]
    concurrently(spark, [stage.store for stage in upstream_stages])
    return _store_packed_mart(stages, marts.FINAL_MART)


def mart_row_audit(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Report each block's case coverage, and fail if a join would change the row count."""
    stages = Stages(spark, data_dir, out_dir)
    tables = stages.inputs.read_all(marts.FINAL_MART.tables)
    block_features = {
        block.name: stages.block(block).frame() for block in marts.FINAL_MART.blocks
    }
    return merging.audit_merges(
        tables["case_base"], {"static": tables["case_static"], **block_features}
    )


def _store_mart(stages: Stages, mart: Mart) -> DataFrame:
    return merging.restore_dropped_columns(
        stages.mart(mart).store(), stages.cases_with_static.schema
    )


def _store_packed_mart(stages: Stages, mart: Mart) -> DataFrame:
    return merging.pack_blocks(_store_mart(stages, mart), mart.blocks)
