"""Corpus preprocessing pipeline: language filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last preserve their input columns, including any extra ones. Every stage accepts an
empty DataFrame.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import bpe
from riskmart.llm.frames import WORD_PATTERN, read_table, unique_column_name
from riskmart.llm.language import filter_by_language, train_language_model
from riskmart.llm.line_dedup import remove_repeated_lines
from riskmart.llm.mixing import apply_mixture
from riskmart.llm.near_dedup import drop_near_duplicates
from riskmart.llm.pretokens import vocabulary_path
from riskmart.llm.queries import MIXTURE, RANK_FILE
from riskmart.session import shared_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Documents whose text is null, empty or has no letters are dropped. A document does not need its
    own ``lang`` label to be kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen sequences of three or more lines and recompute ``n_chars``.

    A document is dropped if this leaves it with no words. Documents with no lines removed pass
    through unchanged, even if their text is null or empty.
    """
    temp_col = unique_column_name(docs, "deduped")
    text = F.col(temp_col)["text"]
    is_unchanged = F.col(temp_col)["removed_lines"] == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length(text))
    # Drop rows with explode: a filter would be pushed below the projection and rebuild each text twice.
    retained = F.explode(
        F.when(is_unchanged | text.rlike(WORD_PATTERN), F.array(temp_col))
    )
    deduped_df = remove_repeated_lines(docs, into=temp_col).withColumn(
        temp_col, retained
    )
    return deduped_df.withColumns({"text": text, "n_chars": n_chars}).drop(temp_col)


def deduplicate_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per cluster.

    Documents with no words or no id are not clustered and are kept. A duplicate id is kept once.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, using each document at most three times.

    A null source is treated as its own source. Documents with no words are excluded.
    """
    return apply_mixture(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether they decode to the original text.

    Null text is treated as empty. Only ``doc_id``, ``lang`` and ``source`` are kept from the input.
    """
    tokenizer = bpe.load_ranks(vocabulary_path(RANK_FILE))
    return bpe.encode(docs, tokenizer, offsets=False, verify=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.ids AS token_ids",
        "tokens.round_trips",
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_similar_documents),
    ("source_mix", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Outputs are kept in ``out_dir`` as ``<stage>.parquet`` and must not already exist. ``out_dir``
    defaults to a new directory under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}.parquet")
        docs = read_table(spark, out_dir, name)
    return docs
