"""Test fuzzy matching against reference edit distances, and scoring on synthetic insults."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.llm.levenshtein import Trie, max_edit_distance
from riskmart.llm.toxicity import score_toxicity, train_toxicity_model

# Nonsense words used as placeholders for toxic terms.
INSULTS = ("grobnik", "zarflinger", "blart")
LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab𝒸", min_size=1, max_size=10), unique=True, max_size=12),
    st.lists(st.text("ab𝒸d", max_size=12), max_size=12),
)
def test_trie_matches_agree_with_brute_force_edit_distance(terms, words):
    words += [
        variant
        for t in terms
        for variant in (t, t[1:], "d" + t + "d", t[:3] + "d" + t[5:])
    ]
    distances = [
        (w, t, edit_distance(a, b))
        for w, a in enumerate(words)
        for t, b in enumerate(terms)
    ]
    expected = [
        match
        for match in distances
        if match[2] <= max_edit_distance(len(terms[match[1]]))
    ]
    assert sorted(map(tuple, Trie(terms).matches(words).T.tolist())) == expected


def test_max_length_term_does_not_overflow_automaton_state():
    words = ["a" * length for length in (57, 58, 62, 63)]
    assert Trie(["a" * 60]).matches(words).tolist() == [[1, 2], [0, 0], [2, 2]]
