"""Score toxicity using fuzzy lexicon matching and context weighting.

The lexicon is learned from labelled data: a term is a word that occurs almost only in toxic texts.
Levenshtein automata find words within a small edit distance of a term. Benign lookalikes are
excluded, and the more of them a term has, the lower the weight of its other misspellings. Inflected
forms may be too rare to learn individually, so their counts are also aggregated by stem.

Each hit is then weighted by its context: lower if quoted or reported, higher if addressed to the
reader. Logistic regression converts the sum and density of hits into a probability. It is fitted on
a holdout set, because the lexicon separates its own training texts better than unseen ones.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.expressions import aggregate
from riskmart.llm import batches
from riskmart.llm.batches import Words
from riskmart.llm.frames import store, checkpoint_with_metrics, limit_arrow_batch_size
from riskmart.llm.levenshtein import MAX_TERM_LENGTH, Trie

CONTEXT_WORDS = 6
QUOTED_FACTOR = 0.1
REPORTED_FACTOR = 0.3
ADDRESSED_FACTOR = 1.5

QUOTATION_MARKS = '"“”„«»'
# Words that introduce reported speech or the mention of a word, in four languages.
REPORTING_WORDS = frozenset(
    "said says wrote quoted quote word term slur "
    "sagte schrieb zitiert wort dit écrit cité mot dijo escribió citó palabra".split()
)
# Words that address the reader. The German "du" is excluded because it is also a French article.
ADDRESSING_WORDS = frozenset(
    "you your yourself dich dein deine bist tu toi vous tú eres".split()
)

# A stem is a word with a short suffix removed. Words matched only by stem get a lower weight.
MIN_STEM_LENGTH = 4
MAX_SUFFIX_LENGTH = 3
INFLECTED_FACTOR = 0.5

MAX_TERMS = 20_000
MAX_LOOKALIKES = 200_000

# Priors: the odds that a word is a term, and the fraction of texts containing a term that are toxic.
_TERM_ODDS = 1 / 500
_TERM_PRECISION = 0.95
_MIN_TERM_WEIGHT = 0.3
_MIN_STEM_WEIGHT = 0.9
# Require several forms per stem, or one frequent term would flag every word with the same prefix.
_MIN_FORMS = 3
_MAX_TEXTS_PER_FORM = 2
# The prior dominates when labels are scarce: one full-weight hit classifies a short text as toxic.
_PRIOR_COEFFICIENTS = (-3.0, 2.5, 2.5)

_COUNT_AGGREGATES = (
    "sum(toxic) AS toxic",
    "sum(clean) AS clean",
    "bit_or(contexts) AS contexts",
)


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms, their exact and fuzzy match weights, and benign lookalikes to exclude.

    ``stems`` maps each stem to the weight of any word formed by adding a suffix to it.
    """

    terms: list[str]
    weights: np.ndarray
    misspelled_weights: np.ndarray
    lookalikes: frozenset[str]
    stems: dict[str, float]

    def inflected_weights(self, words: list[str]) -> np.ndarray:
        """Return the highest stem weight for each word, or 0 if no stem matches."""
        word_array = pa.array(words, pa.string())
        stem_array = pa.array(list(self.stems), pa.string())
        stem_indices = [
            pc.index_in(
                pc.utf8_slice_codeunits(word_array, 0, -suffix_length), stem_array
            ).fill_null(-1)
            for suffix_length in range(1, MAX_SUFFIX_LENGTH + 1)
        ]
        return np.array([*self.stems.values(), 0.0])[np.stack(stem_indices)].max(axis=0)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients (intercept, log hit sum, log hit density)."""

    lexicon: Lexicon
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    terms: Collection[str] = (),
    max_labelled: int = 50_000,
) -> ToxicityModel:
    """Train a model on the texts of at most ``max_labelled`` ids in ``labels``, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` columns; rows with a null in either are ignored. Texts
    are deduplicated, and a text is toxic if any of its labels is 1. ``terms`` are added to the
    lexicon at full weight, and are its only entries unless there are both toxic and clean examples.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sampled_labels = _sample_labels(labels, max_labelled)
    texts = docs.select("doc_id", batches.sanitize_text("text").alias("text"))
    examples = store(
        aggregate(
            texts.join(F.broadcast(sampled_labels), "doc_id"),
            [F.md5("text").alias("digest")],
            "first(text) AS text",
            "max(toxic) AS toxic",
        ).selectExpr("text", "toxic", "crc32(digest) % 4 = 0 AS set_aside")
    )
    schema = "set_aside boolean, word string, toxic long, clean long, contexts long"
    counts = store(
        aggregate(
            examples.mapInArrow(_count_document_frequencies, schema),
            ["set_aside", "word"],
            *_COUNT_AGGREGATES,
        )
    )
    train_lexicon = _learn_lexicon(counts.filter("NOT set_aside"), terms)
    coefficients = _fit_logistic_regression(examples.filter("set_aside"), train_lexicon)
    return ToxicityModel(_learn_lexicon(counts, terms), coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add (or replace) the struct column ``output_col`` with a toxicity ``score`` from 0 to 1.

    The struct also holds ``n_words``, ``evidence`` (the weighted sum of hits), the number of
    ``hits``, and how many are ``misspelled`` or ``quoted``. Each row is scored independently, using
    only its full ``text``. Null and empty texts get the same low score as any text without a hit.
    Other columns are preserved, and empty input produces empty output.
    """
    match_stats = F.col(output_col)
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.curve, _predictors(match_stats), strict=True)
    )
    with_hits = docs.withColumn(
        output_col, _match_lexicon(docs.sparkSession, model.lexicon)
    )
    return with_hits.withColumn(
        output_col, match_stats.withField("score", 1 / (1 + F.exp(-log_odds)))
    )


def _sample_labels(labels: DataFrame, max_ids: int) -> DataFrame:
    """Sample the ``max_ids`` ids with the smallest hashes, sorting only about twice that many."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels, metrics = checkpoint_with_metrics(
        aggregate(valid_labels, ["doc_id"], "max(toxic = 1) AS toxic")
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    return (
        doc_labels.filter(sample_key * metrics["rows"] <= 2 * max_ids)
        .orderBy(sample_key, "doc_id")
        .limit(max_ids)
    )


def _extract_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, since digits often substitute for letters."""
    return Words.of(pc.utf8_lower(texts), str.isalnum)


def _count_document_frequencies(
    stream: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts containing each word, per chunk.

    ``contexts`` is a 64-bit mask. Each pair of words surrounding the word in a toxic text is hashed
    to one of its bits.
    """
    for chunk in (
        batch[rows] for batch in stream for rows in batches.chunk_slices(batch["text"])
    ):
        for is_holdout in pc.unique(chunk["set_aside"]):
            split = chunk.filter(pc.equal(chunk["set_aside"], is_holdout))
            words = _extract_words(split["text"])
            pairs = np.sort(
                words.codes * len(split) + batches.parent_indices(words.bounds)
            )
            codes, rows = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(split))
            labels = np.asarray(split["toxic"])
            vocab_size = len(words.vocabulary)
            is_toxic = labels[rows]
            in_toxic_text = np.repeat(labels, np.diff(words.bounds))
            context_hashes = np.roll(
                batches.hash_ngrams(words.hashes()[in_toxic_text], 3), 1
            )
            contexts = np.zeros(vocab_size, np.uint64)
            np.bitwise_or.at(
                contexts, words.codes[in_toxic_text], 1 << context_hashes % 64
            )
            yield pa.record_batch(
                {
                    "set_aside": pa.repeat(is_holdout, vocab_size),
                    "word": pa.array(words.vocabulary, pa.string()),
                    "toxic": np.bincount(codes[is_toxic], minlength=vocab_size),
                    "clean": np.bincount(codes[~is_toxic], minlength=vocab_size),
                    "contexts": contexts.view(np.int64),
                }
            )


def _learn_lexicon(counts: DataFrame, extra_terms: Collection[str]) -> Lexicon:
    word_counts = store(aggregate(counts, ["word"], *_COUNT_AGGREGATES))
    learned_weights, stems = _learn_term_and_stem_weights(word_counts)
    term_weights = learned_weights | {term.lower(): 1.0 for term in extra_terms}
    terms = list(term_weights)
    weights = np.array(list(term_weights.values()))
    trie = Trie(terms)

    def find_fuzzy_matches(
        stream: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            word_indices, term_indices, distances = trie.matches(
                batch["word"].to_pylist()
            )
            is_lookalike = ~np.isin(word_indices, word_indices[distances == 0])
            lookalike_rows = batch.take(word_indices[is_lookalike])
            yield lookalike_rows.append_column(
                "term_no", pa.array(term_indices[is_lookalike])
            )

    benign_words = word_counts.filter("clean >= toxic").select("word", "clean")
    fuzzy_matches = store(
        benign_words.mapInArrow(
            find_fuzzy_matches, "word string, clean long, term_no long"
        )
    )
    lookalike_counts = np.zeros(len(terms))
    for term_index, n in fuzzy_matches.groupBy("term_no").count().collect():
        lookalike_counts[term_index] = n
    ranked_lookalikes = (
        fuzzy_matches.drop("term_no").distinct().orderBy(F.desc("clean"), "word")
    )
    lookalikes = ranked_lookalikes.limit(MAX_LOOKALIKES).toArrow()["word"].to_pylist()
    return Lexicon(
        terms, weights, weights / (1 + lookalike_counts), frozenset(lookalikes), stems
    )


def _learn_term_and_stem_weights(
    word_counts: DataFrame,
) -> tuple[dict[str, float], dict[str, float]]:
    """Learn weights for the words and stems that occur almost only in toxic texts."""
    [base_rate] = word_counts.selectExpr(
        "try_divide(sum(toxic), sum(toxic + clean))"
    ).first()
    if not base_rate or base_rate >= _TERM_PRECISION:
        return {}, {}
    # Near-duplicates of a toxic text would turn all its rare words into terms. They repeat each word
    # in the same context, so cap its count at the number of contexts until the bitmask saturates.
    capped_count = (
        "if(bit_count(contexts) < 32, least(toxic, bit_count(contexts)), toxic)"
    )
    forms = word_counts.filter(f"length(word) <= {MAX_TERM_LENGTH}").withColumn(
        "toxic", F.expr(capped_count)
    )
    stems_expr = f"transform(sequence(1, {MAX_SUFFIX_LENGTH}), ending -> left(word, length(word) - ending))"
    stem_counts = aggregate(
        forms.selectExpr(f"explode({stems_expr}) AS word", "toxic", "clean"),
        ["word"],
        f"sum(least(toxic, {_MAX_TEXTS_PER_FORM})) AS toxic",
        "sum(clean) AS clean",
        "count_if(toxic > 0) AS forms",
    ).filter(f"length(word) >= {MIN_STEM_LENGTH} AND forms >= {_MIN_FORMS}")
    stems = _select_top_terms(stem_counts, base_rate, _MIN_STEM_WEIGHT)
    inflected_weights = {
        stem: INFLECTED_FACTOR * weight for stem, weight in stems.items()
    }
    return _select_top_terms(forms, base_rate, _MIN_TERM_WEIGHT), inflected_weights


def _select_top_terms(
    counts: DataFrame, base_rate: float, min_weight: float
) -> dict[str, float]:
    """Return the top-ranked words, each mapped to its posterior probability of being a term."""
    log_odds = (
        F.col("toxic") * float(np.log(_TERM_PRECISION / base_rate))
        + F.col("clean") * float(np.log((1 - _TERM_PRECISION) / (1 - base_rate)))
        + float(np.log(_TERM_ODDS))
    )
    top_terms = (
        counts.select("word", "toxic", (1 / (1 + F.exp(-log_odds))).alias("weight"))
        .filter(F.col("weight") >= min_weight)
        .orderBy(F.desc("weight"), F.desc("toxic"), "word")
        .limit(MAX_TERMS)
    )
    return {row.word: row.weight for row in top_terms.collect()}


def _predictors(match_stats: Column) -> list[Column]:
    density = (
        100 * match_stats["evidence"] / F.greatest(match_stats["n_words"], F.lit(50))
    )
    return [F.lit(1.0), F.log1p(match_stats["evidence"]), F.log1p(density)]


def _fit_logistic_regression(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[float, ...]:
    """Fit coefficients on counts grouped by rounded feature values, regularised towards the prior."""
    with_hits = examples.select(
        "toxic", _match_lexicon(examples.sparkSession, lexicon).alias("found")
    )
    rounded_features = (F.round(feature, 2) for feature in _predictors(F.col("found")))
    bins = (
        with_hits.groupBy(*rounded_features)
        .agg(F.count("*"), F.count_if("toxic"))
        .collect()
    )
    bins = np.array(sorted(bins), float).reshape(-1, len(_PRIOR_COEFFICIENTS) + 2)
    features = bins[:, :-2]
    n_texts = bins[:, -2]
    n_toxic = bins[:, -1]
    # Bernoulli variance is at most 1/4, which bounds the Hessian so that steps never overshoot.
    inv_hessian_bound = np.linalg.inv(
        (features.T * n_texts / 4) @ features + np.eye(len(_PRIOR_COEFFICIENTS))
    )
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(5_000):
        expected = n_texts / (1 + np.exp(-features @ coefficients))
        step = inv_hessian_bound @ (
            features.T @ (n_toxic - expected) - (coefficients - _PRIOR_COEFFICIENTS)
        )
        coefficients += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(coefficients.tolist())


def _match_lexicon(spark: SparkSession, lexicon: Lexicon) -> Column:
    limit_arrow_batch_size(spark)
    broadcast_state = spark.sparkContext.broadcast(
        {"lexicon": vars(lexicon), "cache": {}}
    )

    def score_words(words: list[str]) -> list[float]:
        """Return each word's weight, negated to flag a misspelling."""
        state = broadcast_state.value
        lexicon = Lexicon(**state["lexicon"])
        if "trie" not in state:
            state["trie"] = Trie(lexicon.terms)
        word_indices, term_indices, distances = state["trie"].matches(words)
        weights = np.zeros(len(words))
        is_exact = distances == 0
        is_misspelled = (
            np.array([words[i] not in lexicon.lookalikes for i in word_indices], bool)
            & ~is_exact
        )
        misspelled_weights = (
            lexicon.misspelled_weights[term_indices[is_misspelled]]
            / distances[is_misspelled]
        )
        np.minimum.at(weights, word_indices[is_misspelled], -misspelled_weights)
        weights[word_indices[is_exact]] = lexicon.weights[term_indices[is_exact]]
        inflected_weights = lexicon.inflected_weights(words)
        return np.where(
            inflected_weights > np.abs(weights), inflected_weights, weights
        ).tolist()

    def compute_match_stats(texts: pa.Array) -> tuple:
        words = _extract_words(texts)
        signed_weights = np.array(
            batches.get_or_compute(
                broadcast_state.value["cache"], words.vocabulary, score_words
            )
        )
        hits = np.flatnonzero((signed_weights != 0)[words.codes])
        weights = signed_weights[words.codes[hits]]
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        factors, is_quoted = _compute_context_factors(words, hits, rows)
        evidence = np.bincount(rows, np.abs(weights) * factors, len(texts))
        rows_by_hit_type = (rows, rows[weights < 0], rows[is_quoted])
        return (
            np.diff(words.bounds),
            evidence,
            *(np.bincount(hit_rows, None, len(texts)) for hit_rows in rows_by_hit_type),
        )

    schema = "n_words long, evidence double, hits long, misspelled long, quoted long"
    return batches.map_text_chunks("text", compute_match_stats, schema)


def _compute_context_factors(
    words: Words, hits: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hit's weight multiplier based on its context window, and whether it is quoted."""
    first_words = np.maximum(hits - CONTEXT_WORDS, words.bounds[rows])
    last_words = np.minimum(hits + CONTEXT_WORDS, words.bounds[rows + 1] - 1)

    def has_cue(cues: frozenset[str]) -> np.ndarray:
        is_cue = np.fromiter(map(cues.__contains__, words.vocabulary), bool)
        cue_positions = np.flatnonzero(is_cue[words.codes])
        return np.searchsorted(cue_positions, last_words, "right") > np.searchsorted(
            cue_positions, first_words
        )

    # A hit is quoted if its text has an odd number of quotation marks before it, another after it,
    # and one in its context window. This stops an unmatched mark from discounting the rest of a text.
    is_quote = batches.character_byte_mask(words.data, QUOTATION_MARKS.__contains__)
    quote_offsets = np.flatnonzero(is_quote)
    quote_offsets = quote_offsets[words.data[quote_offsets] & 0xC0 != 0x80]
    text_starts = words.text_bounds[rows]
    text_stops = words.text_bounds[rows + 1]
    window_starts = np.maximum(np.append(0, words.stops)[first_words], text_starts)
    window_stops = np.minimum(
        np.append(words.starts, len(words.data))[last_words + 1], text_stops
    )
    n_before_text, n_before_window, n_before_hit, n_through_window, n_through_text = (
        np.searchsorted(
            quote_offsets,
            [text_starts, window_starts, words.starts[hits], window_stops, text_stops],
        )
    )
    is_quoted = (
        ((n_before_hit - n_before_text) % 2 == 1)
        & (n_through_text > n_before_hit)
        & (n_through_window > n_before_window)
    )
    factors = np.select(
        [is_quoted, has_cue(ADDRESSING_WORDS), has_cue(REPORTING_WORDS)],
        [QUOTED_FACTOR, ADDRESSED_FACTOR, REPORTED_FACTOR],
        1.0,
    )
    return factors, is_quoted
