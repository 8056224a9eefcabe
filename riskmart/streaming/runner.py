"""Write streams to workspace tables with exactly-once semantics.

Spark checkpoints each micro-batch's file list before processing it and replays an interrupted
batch on restart. Writes are idempotent: a table records its last batch id and replays are skipped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskmart.sources.files import Location
from riskmart.sources.workspace import Table, Workspace

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint(workspace: Workspace, name: str) -> Location:
    """Return the stream's checkpoint location."""
    return workspace.root / "streams" / name


def run_available_now(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with ``write_batch``, then stop."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint(workspace, name).path)
        .trigger(availableNow=True)
        .foreachBatch(write_batch)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def materialize_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse. Fully evaluating it also commits the stream's state."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def append_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it has already been committed to the table."""
    if not has_batch(table, batch_id):
        table.append(df, batch_no=batch_id)


def upsert_once(table: Table, df: DataFrame, key: Sequence[str], batch_id: int) -> None:
    """Upsert a micro-batch unless it has already been committed to the table."""
    if not has_batch(table, batch_id):
        table.upsert(df, key, batch_no=batch_id)


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the micro-batch has already been committed to the table."""
    return table.notes().get("batch_no", -1) >= batch_id


def read_or_empty(table: Table, schema: StructType | str) -> DataFrame:
    """Read the table, or return an empty DataFrame if nothing has been committed yet."""
    return table.read() if table.exists() else table.spark.createDataFrame([], schema)


def upsert_streaming_aggregate(
    aggregates: DataFrame, workspace: Workspace, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregate into a table, and return its contents."""
    table = workspace.table(name)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        with materialize_batch(updates):
            upsert_once(table, updates, key, batch_id)

    run_available_now(aggregates, workspace, name, write_batch, output_mode="update")
    return read_or_empty(table, aggregates.schema)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB so state can exceed memory, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)
