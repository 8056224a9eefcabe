"""Test quality counts against hand-computed values, and accuracy estimation without labels."""

import random
from collections import Counter

import pytest

from riskmart.llm.quality import estimate_accuracies, score_quality

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_estimates_accuracies_without_labels():
    rng = random.Random(4)
    expected = [0.95, 0.85, 0.75, 0.65, 0.55]

    def sample_votes(label: int) -> tuple[int, ...]:
        votes = (label if rng.random() < accuracy else -label for accuracy in expected)
        return tuple(vote * (rng.random() < 0.7) for vote in votes)

    pattern_counts = Counter(
        sample_votes(rng.choice([1, 1, 1, -1])) for _ in range(50_000)
    )
    assert estimate_accuracies(pattern_counts, len(expected)) == pytest.approx(
        expected, abs=0.02
    )
