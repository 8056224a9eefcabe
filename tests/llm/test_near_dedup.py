"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from riskmart.llm.minhash import MinHash
from tests.llm.corpora import make_unique_words


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(texts: dict[int, str | None]) -> list[tuple]:
    def get_shingles(text: str) -> set[tuple]:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} - {()}

    shingles = {doc_id: get_shingles(text or "") for doc_id, text in texts.items()}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= 85 * len(a | b)
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a near-duplicate corpus with shuffled document ids.

    Includes clusters above and below the similarity threshold, a transitive chain, shared
    boilerplate and edge cases.
    """
    rng = random.Random(5)
    base, chain, boilerplate, borderline = (
        make_unique_words(name, 400) for name in "abcd"
    )

    def make_variant(i: int) -> list[str]:
        words = base[:110]
        for position in rng.sample(range(0, 110, 6), rng.randint(1, 4)):
            words[position] = f"edit{i % 3}"
        return words

    word_lists = [
        *map(make_variant, range(120)),
        *[base[:110]] * 100,
        *(chain[start : start + 100] for start in range(0, 300, 7)),
        *(
            boilerplate[:100] + make_unique_words(i // 2 if i < 8 else i, 21 + i % 2)
            for i in range(400)
        ),
        borderline[:102],
        borderline[:87],
        borderline[200:302],
        borderline[200:286],
    ]
    edge_cases = [None, None, "", " \n", "one", "ONE", "one two", "one\x0btwo "]
    edge_cases += ["É", "é", "a\u00a0b", "a b"]
    texts = [*map(" ".join, word_lists), *edge_cases, "go " * 9, "go go go"]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_bands_and_signatures_are_sized_for_the_threshold(threshold):
    minhash = MinHash(threshold=threshold)
    bands, rows = minhash.banding()
    assert (1 - threshold**rows) ** bands <= minhash.miss
    assert threshold - 0.2 < minhash.lowest_estimate < threshold
