"""Streaming job that incrementally updates per-case features as history files arrive."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import merging, rollup
from riskmart.operators.blocks import BUREAU_A2_LIGHT, BUREAU_A2_MEASURES
from riskmart.schema import KEY
from riskmart.sources.tables import Inputs
from riskmart.sources.workspace import Workspace
from riskmart.streaming import runner

PAYMENT_SCHEMA = ", ".join(
    [
        "case_id bigint",
        "chunk_no int",
        *(f"{measure} double" for measure in BUREAU_A2_MEASURES),
    ]
)


def stream_bureau_a2_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the payment features of every case with new bureau A rows.

    Each micro-batch is reduced to partial aggregates per case and chunk, which are merged into a
    table. Features are recomputed from all partials of the affected cases, so late data is never
    dropped and a chunk may span batches. A batch reads and rewrites only the affected partitions.
    """
    features = BUREAU_A2_LIGHT.sources["bureau_a_2"]
    workspace = Workspace(spark, out_dir)
    partials_table = workspace.case_table("streamed_bureau_a2_partials")
    features_table = workspace.case_table("streamed_bureau_a2_features")

    def write_batch(payments: DataFrame, batch_id: int) -> None:
        with runner.materialize_batch(
            rollup.compute_chunk_partials(payments, features)
        ) as new_partials:

            def merge_partials(existing: DataFrame) -> DataFrame:
                return rollup.combine_partials(
                    existing.unionByName(new_partials), features
                )

            if not runner.has_batch(partials_table, batch_id):
                partials_table.merge(new_partials, merge_partials, batch_no=batch_id)
            affected = partials_table.read_near(new_partials).join(
                merging.case_ids(new_partials), KEY, "left_semi"
            )
            with runner.materialize_batch(
                rollup.finalize_partials(affected, features)
            ) as updates:
                runner.upsert_once(features_table, updates, [KEY], batch_id)

    payment_stream = Inputs(spark, data_dir).stream(
        "bureau_a_2", PAYMENT_SCHEMA, files_per_batch
    )
    runner.run_available_now(
        payment_stream, workspace, "bureau_a2_features", write_batch
    )
    return runner.read_or_empty(
        features_table, rollup.roll_up(payment_stream, features).schema
    )
