"""Incrementally update stored history features without rereading processed raw files.

Alongside the features, the workspace stores partial aggregates of each history table, one row per
case and chunk. New chunks add partials, and only the affected cases are recomputed. All these
tables are partitioned by case id range, and unaffected partitions are neither read nor rewritten.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import merging, rollup
from riskmart.operators.blocks import (
    APPLPREV,
    BUREAU_A1_LIGHT,
    BUREAU_A2_LIGHT,
    FeatureBlock,
)
from riskmart.plans.stages import Stages
from riskmart.schema import CHUNK, KEY, TARGET
from riskmart.session import concurrently, pin, pin_measured
from riskmart.sources.workspace import CaseTable, Workspace

# The blocks whose history tables arrive in chunks.
CHUNKED_BLOCKS = (APPLPREV, BUREAU_A1_LIGHT, BUREAU_A2_LIGHT)


def refresh_history_mart(
    spark: SparkSession, data_dir: str, *, out_dir: str
) -> DataFrame:
    """Refresh the history mart in ``out_dir`` with any new chunks in ``data_dir``."""
    stages = Stages(spark, data_dir, out_dir)
    return upsert_chunks(
        stages.workspace, stages.inputs.read("case_base"), read_chunked_tables(stages)
    )


def read_chunked_tables(stages: Stages) -> dict[str, DataFrame]:
    """Read the history mart's raw source tables, keyed by table name."""
    return {
        name: df
        for block in CHUNKED_BLOCKS
        for name, df in stages.histories(block).items()
    }


def upsert_chunks(
    workspace: Workspace, base: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Upsert new chunks and new base cases into the stored history mart.

    The first call builds the mart. Each chunk is a whole file and is merged only once, so calls are
    idempotent. The mart and its chunk list are committed atomically: after an interruption, either
    the old or the new mart is readable, and the next call completes the update.

    Returns:
        The stored mart with its blocks packed, and ``updated`` true for the upserted cases.
    """
    mart = workspace.case_table("history_mart")
    metadata = mart.notes()
    merged_chunks = metadata.get("chunks", {block.name: [] for block in CHUNKED_BLOCKS})
    aggregation_tasks = [
        partial(_store_partials, workspace, block, histories, merged_chunks[block.name])
        for block in CHUNKED_BLOCKS
    ]
    (new_cases, base_fingerprint), *aggregation_results = concurrently(
        workspace.spark, [partial(_find_new_cases, base, mart), *aggregation_tasks]
    )
    partial_tables, new_partials, chunks = zip(*aggregation_results, strict=True)
    new_metadata = {
        "chunks": dict(zip(merged_chunks, chunks, strict=True)),
        "base": base_fingerprint,
    }

    affected_cases = pin(
        reduce(
            DataFrame.union, (df.select(KEY) for df in new_partials), new_cases
        ).distinct()
    )
    affected_ids = merging.case_ids(affected_cases)
    if new_metadata != metadata:
        cases = base.select(KEY, TARGET).join(affected_ids, KEY, "left_semi")
        partials = [
            table.read_near(affected_cases).join(affected_ids, KEY, "left_semi")
            for table in partial_tables
        ]
        mart.upsert(pin(_finalize_history_mart(cases, partials)), [KEY], **new_metadata)

    mart_df = mart.read()
    flagged_df = mart_df.join(
        affected_ids.select(KEY, F.lit(True).alias("updated")), KEY, "left"
    )
    feature_names = mart_df.drop(KEY, TARGET).columns
    result_df = flagged_df.select(
        KEY, TARGET, F.col("updated").isNotNull().alias("updated"), *feature_names
    )
    return merging.pack_blocks(result_df, CHUNKED_BLOCKS)


def _store_partials(
    workspace: Workspace,
    block: FeatureBlock,
    histories: Mapping[str, DataFrame],
    merged: list[int],
) -> tuple[CaseTable, DataFrame, list[int]]:
    """Aggregate and upsert new chunks. Return the partials table, its new rows and all chunk ids."""
    ((source, features),) = block.sources.items()
    table = workspace.case_table(f"{block.name}_partials")
    new_rows = histories[source].filter(~F.col(CHUNK).isin(merged))
    aggregated_df = rollup.compute_chunk_partials(new_rows, features)
    new_partials, metrics = pin_measured(aggregated_df, chunks=f"collect_set({CHUNK})")
    if metrics["chunks"] or not table.exists():
        table.upsert(new_partials, [KEY, CHUNK])
    return table, new_partials, sorted([*merged, *metrics["chunks"]])


def _find_new_cases(
    base: DataFrame, mart: CaseTable
) -> tuple[DataFrame, list[int | None]]:
    """Return the base case ids missing from the mart, and the base's max id and id checksum.

    New cases usually have ids above the previous high-water mark. If the checksum of the ids up to
    that mark is unchanged, the anti-join is skipped and the mart is not read.
    """
    ids, (high_water_mark, stored_checksum) = base.select(KEY), mart.notes().get(
        "base", (None, None)
    )
    is_old = F.col(KEY) <= F.lit(high_water_mark)
    id_hash = F.xxhash64(KEY)
    checksum_exprs = F.bit_xor(id_hash), F.bit_xor(F.when(is_old, id_hash))
    *fingerprint, old_ids_checksum = ids.agg(F.max(KEY), *checksum_exprs).first()
    if high_water_mark is None:
        return ids, fingerprint
    if old_ids_checksum == stored_checksum:
        return ids.filter(~is_old), fingerprint
    return ids.join(mart.read(), KEY, "left_anti"), fingerprint


def _finalize_history_mart(
    cases: DataFrame, partials: Sequence[DataFrame]
) -> DataFrame:
    block_features = (
        rollup.finalize_partials(block_partials, *block.sources.values())
        for block, block_partials in zip(CHUNKED_BLOCKS, partials, strict=True)
    )
    return merging.fill_history(
        merging.join_case_tables(cases, *block_features), CHUNKED_BLOCKS
    )
