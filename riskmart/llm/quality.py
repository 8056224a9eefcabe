"""Quality filtering by weak supervision, in pure Spark SQL.

Each rule is a labeling function that votes good, votes bad, or abstains. There are no ground-truth
labels: rule accuracies are estimated by expectation-maximisation from their agreement across the
corpus. Each text is then scored by the posterior probability that it is good, so one noisy rule
can't reject what the reliable ones accept.

Estimation needs only the number of texts per vote pattern. There are at most ``3 ** n_rules``
patterns, regardless of corpus size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.frames import WORD_PATTERN, store

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_RULES = 12

_PLAIN_WORD_PATTERN = r"\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:!?]?+"

# Smoothing prior: each rule starts with pseudo-counts of 7 correct votes out of 10.
_PRIOR_ACCURACY = 0.7
_PRIOR_VOTES = 10
_ACCURACY_RANGE = (0.5, 0.999)
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class QualityRule:
    """A labeling function on ``x``, a SQL expression over :func:`compute_text_signals` columns.

    The vote is negative if ``bad`` holds, else positive if ``good`` holds. A null ``x`` abstains.
    """

    name: str
    x: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the vote: 1 for good, -1 for bad, 0 to abstain."""
        vote_expr = f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        return F.expr(f"transform(array({self.x}), x -> {vote_expr})[0]")


def _ratio(numerator: str, denominator: str) -> str:
    return f"try_divide({numerator}, {denominator})"


# The absence of one defect says little about the others, so defect rules never vote good.
RULES = (
    QualityRule("symbols", _ratio("n_symbols", "n_words"), "false", "x > 0.1"),
    QualityRule("shouting", _ratio("n_capital_runs", "n_words"), "false", "x > 0.3"),
    QualityRule("stacked_marks", _ratio("n_mark_runs", "n_words"), "false", "x > 0.1"),
    QualityRule(
        "repeated_phrases", _ratio("n_repeat_words", "n_words"), "false", "x > 0.4"
    ),
    QualityRule("stutter", _ratio("n_stutters", "n_words"), "false", "x > 0.15"),
    QualityRule("repeated_lines", _ratio("n_dup_lines", "n_lines"), "false", "x > 0.3"),
    QualityRule(
        "letterless_words", _ratio("n_letterless", "n_words"), "false", "x > 0.2"
    ),
    QualityRule(
        "word_length",
        _ratio("word_chars", "n_words"),
        "false",
        "x NOT BETWEEN 3 AND 10",
    ),
    QualityRule("plain_words", _ratio("n_plain", "n_words"), "x >= 0.85", "x < 0.7"),
    QualityRule(
        "sentences",
        _ratio("n_sentence_breaks", "n_words"),
        "x BETWEEN 0.02 AND 0.25",
        "x = 0",
    ),
    QualityRule(
        "function_words",
        _ratio("n_distinct_short", "sqrt(n_words)"),
        "x >= 0.8",
        "x < 0.5",
    ),
    QualityRule(
        "variety",
        _ratio("ln(n_distinct_plain)", "ln(n_words)"),
        "x >= 0.85",
        "x < 0.75",
    ),
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text quality signals for each row, treating null text as empty.

    Words are split on ASCII whitespace and lines on ``\\n``. ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs
    at least twice in the text, compared by 64-bit hash. A plain word consists of letters, of which
    only the first may be uppercase, and at most one trailing punctuation mark.
    """
    tokenized = docs.selectExpr("doc_id", "coalesce(text, '') AS text").selectExpr(
        "*",
        f"regexp_extract_all(text, r'{WORD_PATTERN}', 0) AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE r'{WORD_PATTERN}') AS lines",
        rf"""regexp_extract_all(' ' || text, r"\s(?!{_PLAIN_WORD_PATTERN}(?!\S))(\S+)") AS odd""",
    )
    # Sorting makes equal trigrams adjacent, which avoids an all-pairs comparison.
    trigrams = """sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> struct(xxhash64(word, words[i + 1], words[i + 2]) AS phrase, i AS start)
    )) AS phrases"""
    dup_trigrams = """filter(phrases, (own, i) ->
        own.phrase = get(phrases, i - 1).phrase OR own.phrase = get(phrases, i + 1).phrase
    )"""
    dup_positions = (
        f"flatten(transform({dup_trigrams}, own -> sequence(own.start, own.start + 2)))"
    )
    # Symbols and uppercase or punctuation runs can't occur in plain words, so scan only the rest.
    non_plain_text = "concat_ws(' ', odd)"
    signal_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count({non_plain_text}, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct({dup_positions}))",
        "n_lines": "size(lines)",
        "n_plain": "size(words) - size(odd)",
        "n_distinct_plain": "size(vocabulary)",
        "n_distinct_short": "size(filter(vocabulary, word -> length(word) <= 3))",
        "n_letterless": r"size(filter(odd, word -> word NOT RLIKE r'\p{L}'))",
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_capital_runs": rf"regexp_count({non_plain_text}, r'\p{{Lu}}{{2,}}')",
        "n_mark_runs": f"regexp_count({non_plain_text}, '[!?#*$%&|<>]{{2,}}')",
        "n_sentence_breaks": r"regexp_count(text, r'[.!?](?<=\p{Ll}.)\s+\p{Lu}\p{Ll}')",
    }
    return tokenized.selectExpr(
        "*", trigrams, "array_except(words, odd) AS vocabulary"
    ).selectExpr(
        "doc_id", *(f"bigint({expr}) AS {name}" for name, expr in signal_exprs.items())
    )


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's signals plus ``votes``, ``quality``, ``base_failed`` and ``kept``.

    Signals come from :func:`compute_text_signals`. ``quality`` is the posterior probability that
    the text is good, or 0.5 if all rules abstain; ``min_probability`` is an inclusive threshold. A
    text that is too short (including null or empty) or mostly repeated phrases is flagged
    ``base_failed`` and never kept. Ids are passed through and may be null or duplicated. Duplicate
    rows each contribute votes, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes = F.struct(*(rule.vote().alias(rule.name) for rule in rules))
    with_votes = store(compute_text_signals(docs)).withColumn("votes", votes)
    pattern_counts = {
        tuple(row[0]): row[1] for row in with_votes.groupBy("votes").count().collect()
    }
    weights = map(_log_odds, estimate_accuracies(pattern_counts, len(rules)))
    log_odds = sum(
        F.col("votes")[rule.name] * w for rule, w in zip(rules, weights, strict=True)
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return with_votes.select(
        "*",
        (1 / (1 + F.exp(-log_odds))).alias("quality"),
        F.expr(failed_expr).alias("base_failed"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability))


def estimate_accuracies(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> list[float]:
    """Estimate each rule's accuracy, excluding abstentions, from text counts per vote pattern.

    Rules are assumed to make independent errors and to be no worse than chance. The class prior is
    fixed at 0.5: a learned prior would favor the degenerate solution of labeling every text good.
    """
    sparse_patterns = [
        ([(rule, vote) for rule, vote in enumerate(pattern) if vote], n_texts)
        for pattern, n_texts in sorted(pattern_counts.items())
    ]
    lower, upper = _ACCURACY_RANGE
    accuracies = [_PRIOR_ACCURACY] * n_rules
    for _ in range(_MAX_ITERATIONS):
        weights = [_log_odds(accuracy) for accuracy in accuracies]
        n_correct, n_votes = [_PRIOR_ACCURACY * _PRIOR_VOTES] * n_rules, [
            _PRIOR_VOTES
        ] * n_rules
        for votes, n_texts in sparse_patterns:
            p_good = 1 / (
                1 + math.exp(-sum(weights[rule] * vote for rule, vote in votes))
            )
            for rule, vote in votes:
                n_correct[rule] += n_texts * (p_good if vote > 0 else 1 - p_good)
                n_votes[rule] += n_texts
        prev_accuracies = accuracies
        accuracies = [
            min(max(c / n, lower), upper)
            for c, n in zip(n_correct, n_votes, strict=True)
        ]
        if math.dist(prev_accuracies, accuracies) < 1e-7:
            break
    return accuracies


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
