"""Language identification by word frequencies, backing off to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each. An out-of-vocabulary
word is scored by the mean over its n-grams, using the highest order with a match. A text is assigned
the language with the highest mean word score (Jauhiainen, Lindén and Jauhiainen, 2016).
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm import batches
from riskmart.llm.batches import Words
from riskmart.llm.frames import store, unique_column_name, limit_arrow_batch_size

UNDETERMINED = "und"

_WHOLE_WORD = 0


@dataclass(frozen=True)
class LanguageModel:
    """A table of (word or n-gram, language) entries, sorted by the feature hash in ``keys``.

    Each gain is the log ratio of the feature's frequency in that language to an unseen feature's.
    """

    languages: list[str]
    longest_gram: int
    keys: np.ndarray
    language_nos: np.ndarray
    gains: np.ndarray


def train_language_model(
    docs: DataFrame,
    longest_gram: int = 4,
    min_frequency: float = 1e-6,
    max_entries: int = 1_000_000,
) -> LanguageModel:
    """Train a model from word and n-gram counts over rows with non-null ``text`` and ``lang``.

    Features whose relative frequency within a language and feature kind is below ``min_frequency``
    are treated as unseen in that language. Of the rest, the model keeps at most the ``max_entries``
    most frequent, at 16 bytes each. Rows are not deduplicated. The model is empty if there are no
    labelled words.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_docs = docs.filter("lang IS NOT NULL").select(
        "lang", batches.sanitize_text("text").alias("text")
    )
    word_counts = (
        labelled_docs.mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    feature_counts = store(
        word_counts.mapInArrow(
            partial(_count_features, longest_gram),
            "lang string, kind long, key long, n long",
        )
        .groupBy("lang", "kind", "key")
        .agg(F.sum("n").alias("n"))
    )
    totals = store(
        feature_counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    )
    entries = (
        feature_counts.join(totals, ["lang", "kind"])
        .selectExpr("key", "lang", "n / total AS share")
        .filter(F.col("share") >= min_frequency)
        .orderBy(F.desc("share"), "key", "lang")
        .limit(max_entries)
        .toArrow()
    )
    languages = pc.unique(entries["lang"]).sort()
    keys = entries["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys, kind="stable")
    language_indices = pc.index_in(entries["lang"], languages).to_numpy()
    gains = np.log(entries["share"].to_numpy() / (min_frequency / 10)).astype(
        np.float32
    )
    return LanguageModel(
        languages.to_pylist(),
        longest_gram,
        keys[order],
        language_indices[order],
        gains[order],
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add or replace the struct column ``output_col`` with ``lang_pred`` and a ``score`` in [0, 1].

    Each row is classified independently, using only its full ``text``. The score is the top
    language's softmax probability times the fraction of words with a known feature. Null text,
    text without letters, and any text scored by an empty model get ``und`` and 0. Ties go to the
    language that sorts first. Other columns are preserved, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _predict(LanguageModel(**broadcast_model.value), texts)

    result = batches.map_text_chunks("text", predict, "lang_pred string, score double")
    return docs.withColumn(output_col, result)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to the model's languages. An empty model
    can't classify text, so it drops only rows whose text has no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "language")
    prediction = F.col(temp_col)
    allowed_languages = model.languages if languages is None else list(languages)
    is_match = prediction["lang_pred"].isin(allowed_languages) & (
        prediction["score"] >= min_score
    )
    return identify_language(docs, model, temp_col).filter(is_match).drop(temp_col)


def _extract_words(texts: pa.Array) -> Words:
    """Extract lowercase runs of letters and combining marks, which many scripts use for vowels."""
    return Words.of(
        pc.utf8_lower(texts), lambda char: unicodedata.category(char)[0] in "LM"
    )


def _extract_features(words: list[str], kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return whole-word or character n-gram hashes, and the source word index of each.

    For n-grams of two or more characters, each word is padded with a space on both sides.
    """
    if kind == _WHOLE_WORD:
        return batches.hash_strings(words), np.arange(len(words))
    padding = " " if kind > 1 else ""
    padded_text = padding + (2 * padding).join(words) + padding
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2 * len(padding)
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    ngram_counts = np.maximum(sizes - kind + 1, 0)
    starts = batches.concat_ranges(batches.sizes_to_bounds(sizes)[:-1], ngram_counts)
    hashes = batches.hash_ngrams(batches.mix_bits(code_points), kind)
    return hashes[starts], np.repeat(np.arange(len(words)), ngram_counts)


def _split_by_language(
    stream: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in stream:
        for language in pc.unique(batch["lang"]):
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(stream):
        for chunk in batches.chunk_slices(batch["text"]):
            words = _extract_words(batch["text"][chunk])
            counts = np.bincount(words.codes)
            vocabulary = pa.array(words.vocabulary, pa.string())
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "word": vocabulary,
                    "n": counts,
                }
            )


def _count_features(
    longest_gram: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(stream):
        words = batch["word"].to_pylist()
        counts = batch["n"].to_numpy()
        for kind in range(longest_gram + 1):
            hashes, word_indices = _extract_features(words, kind)
            keys, key_indices = np.unique(hashes, return_inverse=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(keys)),
                    "kind": np.full(len(keys), kind),
                    "key": keys.view(np.int64),
                    "n": np.bincount(key_indices, counts[word_indices]).astype(
                        np.int64
                    ),
                }
            )


def _word_gains(model: LanguageModel, vocabulary: list[str]) -> np.ndarray:
    """Compute each word's gain per language, backing off to shorter n-grams until one matches."""
    num_languages = len(model.languages)
    gains = np.zeros((len(vocabulary), num_languages), np.float32)
    unmatched = np.arange(len(vocabulary))
    for kind in (_WHOLE_WORD, *range(model.longest_gram, 0, -1)):
        hashes, word_indices = _extract_features(
            [vocabulary[i] for i in unmatched.tolist()], kind
        )
        match_starts = np.searchsorted(model.keys, hashes)
        match_counts = np.searchsorted(model.keys, hashes, "right") - match_starts
        entries = batches.concat_ranges(match_starts, match_counts)
        flat_indices = (
            np.repeat(word_indices, match_counts) * num_languages
            + model.language_nos[entries]
        )
        sums = np.bincount(
            flat_indices, model.gains[entries], len(unmatched) * num_languages
        ).reshape(-1, num_languages)
        known_feature_counts = np.bincount(
            word_indices[match_counts > 0], minlength=len(unmatched)
        )
        gains[unmatched] = sums / np.maximum(known_feature_counts, 1)[:, None]
        unmatched = unmatched[known_feature_counts == 0]
    return gains


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    words = _extract_words(texts)
    gains = _word_gains(model, words.vocabulary)
    text_indices = batches.parent_indices(words.bounds)

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values[words.codes], len(texts))

    known_word_counts = sum_by_text(gains.any(axis=1))
    # Words in a text aren't independent, so logits grow only with the square root of their count.
    logits = np.stack([sum_by_text(column) for column in gains.T]) / np.sqrt(
        np.maximum(known_word_counts, 1)
    )
    top_probs = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    scores = top_probs * known_word_counts / np.maximum(np.diff(words.bounds), 1)
    predictions = np.array(model.languages, object)[logits.argmax(axis=0)]
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
    return np.where(has_letter, predictions, UNDETERMINED), scores * has_letter
