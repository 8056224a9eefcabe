"""Shared Spark helpers for the corpus operators: input tables, document keys and checkpoints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.session import pin_measured
from riskmart.sources.files import Location

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Key columns that identify a document in derived tables; see `document_key_columns`.
DOCUMENT_KEY = ["doc", "version"]

_MAX_DOC_ID = 2**63 - 1
_TASK_BYTES = 1 << 20
_MIN_TASK_ROWS = 10_000
# Compacting a small checkpoint is worth an extra shuffle if it cuts the file count by this factor.
_MIN_COMPACTION = 4
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning across cores if too small for Spark to split."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) == 1
        and 1 < (num_tasks := location.size() // _TASK_BYTES) < 4 * num_cores
    ):
        return df.repartition(min(num_tasks, num_cores))
    return df


def document_key_columns(docs: DataFrame) -> list[Column]:
    """Return the two non-null key columns that identify and order documents.

    Documents are ordered by id, nulls last. Rows with the same id but different text are distinct
    documents, while rows with the same id and text are duplicates of one document.
    """
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(_MAX_DOC_ID))
    return [doc_id.alias("doc"), F.xxhash64(docs["text"]).alias("version")]


def join_by_document(
    docs: DataFrame, attributes_df: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join ``attributes_df`` by document key as the struct ``output_col``, which must not exist."""
    struct_df = attributes_df.select(F.struct("*").alias(output_col))
    join_keys = zip(document_key_columns(docs), DOCUMENT_KEY, strict=True)
    return docs.join(
        struct_df,
        [key == struct_df[output_col][field] for key, field in join_keys],
        how,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def checkpoint_with_metrics(
    df: DataFrame, like: DataFrame | None = None, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` to shared storage, collecting a ``rows`` count and other SQL aggregates.

    Downstream steps read only the checkpoint, so cleanup of upstream shuffle files is enabled.
    A job then needs disk space for its largest step rather than for all steps combined. Small
    results are coalesced to a few partitions, regardless of how many tasks produced them.

    ``like`` is a checkpointed DataFrame with a similar row count, used to choose the partition
    count. Shuffle partitions are sized for text, so a table of ids would otherwise write many
    nearly empty files to shared storage.
    """
    conf = df.sparkSession.conf
    if like is not None:
        num_partitions = max(like.rdd.getNumPartitions(), 1)
        if num_partitions * _MIN_COMPACTION <= int(
            conf.get("spark.sql.shuffle.partitions")
        ):
            df = df.repartition(num_partitions)
    previous_cleanup = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        checkpointed_df, metrics = pin_measured(df, rows="count(*)", **aggregates)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed_df.coalesce(max(num_cores, metrics["rows"] // _MIN_TASK_ROWS)),
        metrics,
    )


def store(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Checkpoint ``df`` with :func:`checkpoint_with_metrics`, discarding the metrics."""
    return checkpoint_with_metrics(df, like)[0]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches for Python workers to 4 MB (default 64), unless already configured."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")
