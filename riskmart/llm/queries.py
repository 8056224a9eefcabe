"""Corpus jobs over the ``documents``, ``labels`` and ``embeddings`` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import bpe, language, mixing, quality, toxicity, vector_search
from riskmart.llm.frames import read_table
from riskmart.llm.line_dedup import remove_repeated_lines
from riskmart.llm.minhash import MinHash
from riskmart.llm.near_dedup import find_near_duplicates
from riskmart.llm.pretokens import vocabulary_path
from riskmart.llm.suffix_dedup import remove_repeated_passages
from riskmart.llm.token_counts import count_tokens

# Sources get weights 1, 2, 3, 1, ... in code point order and are repeated at most three times.
MIXTURE = mixing.Mixture(mixing.cyclic_weights((1, 2, 3)), max_repeats=3)
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words sampled per document for a mixture the size of the corpus."""
    return mixing.plan_mixture(read_table(spark, data_dir, "documents"), MIXTURE)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~_is_held_out()))
    return language.identify_language(docs, model).select(
        "doc_id", _is_held_out(), "language.*"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=3, threshold=0.85))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, filter decision and probability of being good."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality.score_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(docs, labels.filter(~_is_held_out()))
    predicted = (F.col("toxicity.score") >= threshold).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", _is_held_out(), "toxicity.score", predicted, "toxicity.evidence"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each vector whose id is a multiple of ``query_stride``.

    All embeddings are searched, after being quantized to steps of 1/256.
    """
    vector = vector_search.to_fixed_point("embedding", 256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return vector_search.top_k(
        vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = bpe.load_ranks(vocabulary_path(RANK_FILE, tokenizer_dir))
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "tokens.ids",
        "bigint(zeroifnull(try_element_at(tokens.stops, -1))) AS n_chars",
    )
    return bpe.decode(encoded, tokenizer, "ids").selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded.bytes, 256) AS decoded_sha256",
        "n_chars",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of three or more lines, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs).select("doc_id", "deduped.*")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs).select("doc_id", "deduped.*")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the context length ``limit``."""
    docs = read_table(spark, data_dir, "documents")
    with_counts = count_tokens(docs, vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    is_over_limit = F.col("counts.n_tokens") > limit
    return with_counts.select("doc_id", "counts.*", is_over_limit.alias("over_limit"))


def _is_held_out() -> Column:
    """Flag a 25% holdout split by id hash, reproducible on any system. Null ids are excluded."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2").alias("held_out")
