"""Vectorized fuzzy matching of words against a lexicon by Levenshtein distance.

Each word has a Levenshtein automaton whose state is one bitmask per edit count: bit ``i`` is set
if the word's first ``i`` characters match the current trie prefix within that many edits (Wu and
Manber, 1992). All automata traverse the lexicon's trie together, breadth-first. When an automaton
has no active states, the subtree is pruned for that word.
"""

from collections.abc import Sequence

import numpy as np

from riskmart.llm import batches

# Terms of at least 4 characters allow one edit; terms of at least 8 allow two.
EDIT_LENGTH_THRESHOLDS = (4, 8)
# Maximum length that fits in a 64-bit state, including the allowed edits.
MAX_TERM_LENGTH = 60

_ONE = np.uint64(1)


def max_edit_distance(term_length):
    """Return the number of insertions, deletions and substitutions allowed for a term length."""
    return np.searchsorted(EDIT_LENGTH_THRESHOLDS, term_length, "right")


class Trie:
    """An array-based trie of distinct terms, in breadth-first order so siblings are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term has between 1 and {MAX_TERM_LENGTH} characters")
        lengths_by_prefix = {"": [0]}
        for term in terms:
            for prefix_length in range(len(term) + 1):
                lengths_by_prefix.setdefault(term[:prefix_length], []).append(len(term))
        prefixes = sorted(lengths_by_prefix, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._children = (
            batches.sizes_to_bounds(np.bincount(parents, minlength=len(prefixes))) + 1
        )
        code_points = [ord(prefix[-1:] or "\0") for prefix in prefixes]
        self._alphabet, self._letters = np.unique(code_points, return_inverse=True)
        self._term_nos = np.full(len(prefixes), -1)
        self._term_nos[[node_by_prefix[term] for term in terms]] = np.arange(len(terms))
        max_lengths = np.array([max(lengths_by_prefix[prefix]) for prefix in prefixes])
        self._edits = max_edit_distance(max_lengths)
        self._longest_word = max_lengths + self._edits
        self._shortest_word = (
            np.array([min(lengths_by_prefix[prefix]) for prefix in prefixes])
            - self._edits
        )

    def matches(self, words: Sequence[str]) -> np.ndarray:
        """Return a ``(3, num_matches)`` array of word indices, term indices and edit distances."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        candidates = np.flatnonzero(lengths <= self._longest_word[0])
        # Process words in batches to keep the traversal arrays small.
        batch_size = max(1, 2_000_000 // len(self._letters))
        results = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(candidates), batch_size):
            batch_indices = candidates[start : start + batch_size]
            for word_indices, *rest in self._walk(
                [words[i] for i in batch_indices.tolist()], lengths[batch_indices]
            ):
                results.append(np.stack([batch_indices[word_indices], *rest]))
        return np.hstack(results)

    def _walk(self, words: list[str], lengths: np.ndarray):
        char_masks = self._places(words, lengths)
        accept_masks = _ONE << lengths.astype(np.uint64)
        word_indices, nodes, depth = (
            np.arange(len(words)),
            np.zeros(len(words), np.int64),
            0,
        )
        states = [
            np.full(len(words), (2 << n) - 1, np.uint64)
            for n in range(len(EDIT_LENGTH_THRESHOLDS) + 1)
        ]
        while len(word_indices):
            child_counts = self._children[nodes + 1] - self._children[nodes]
            parent_indices = np.repeat(np.arange(len(nodes)), child_counts)
            nodes = batches.concat_ranges(self._children[nodes], child_counts)
            depth = depth + 1
            length = lengths[word_indices[parent_indices]]
            in_range = (self._shortest_word[nodes] <= length) & (
                length <= self._longest_word[nodes]
            )
            parent_indices, nodes = parent_indices[in_range], nodes[in_range]
            word_indices = word_indices[parent_indices]
            match_masks = char_masks[word_indices, self._letters[nodes]]
            states = _advance_states(
                [state[parent_indices] for state in states], match_masks
            )
            active = np.flatnonzero(
                np.choose(self._edits[nodes], states)
                & (2 * accept_masks[word_indices] - 1)
            )
            word_indices, nodes, states = (
                word_indices[active],
                nodes[active],
                [state[active] for state in states],
            )
            terminals = np.flatnonzero(self._term_nos[nodes] >= 0)
            distances = sum(
                state[terminals] & accept_masks[word_indices[terminals]] == 0
                for state in states
            )
            is_match = distances <= max_edit_distance(depth)
            yield word_indices[terminals[is_match]], self._term_nos[
                nodes[terminals[is_match]]
            ], distances[is_match]

    def _places(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask of the 1-based positions of each alphabet character in each word."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        char_indices = np.minimum(
            np.searchsorted(self._alphabet, code_points), len(self._alphabet) - 1
        )
        bits = _ONE << batches.concat_ranges(np.ones_like(lengths), lengths).astype(
            np.uint64
        )
        char_masks = np.zeros((len(words), len(self._alphabet)), np.uint64)
        word_indices = np.repeat(np.arange(len(words)), lengths)
        np.add.at(
            char_masks,
            (word_indices, char_indices),
            bits * (self._alphabet[char_indices] == code_points),
        )
        return char_masks


def _advance_states(
    states: list[np.ndarray], match_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one character via match, insertion, substitution or deletion."""
    next_states = [states[0] << _ONE & match_masks]
    for lower_edit_state, state in zip(states, states[1:], strict=False):
        next_states.append(
            state << _ONE & match_masks
            | lower_edit_state
            | (lower_edit_state | next_states[-1]) << _ONE
        )
    return next_states
