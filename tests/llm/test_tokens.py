"""Test encoding, decoding and token counts against reference tokenizers run on full texts."""

import numpy as np
import pytest
import sentencepiece
from tokenizers import pre_tokenizers

from riskmart.llm import bpe
from riskmart.llm.batches import hash_strings
from riskmart.llm.pretokens import vocabulary_path
from riskmart.llm.queries import RANK_FILE
from riskmart.llm.token_counts import LengthTable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_fuzz_texts,
)

TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *make_fuzz_texts(2000)]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_ranks(vocabulary_path(RANK_FILE))


def test_byte_alphabet_matches_tokenizers_library():
    assert sorted(bpe.byte_characters()) == sorted(pre_tokenizers.ByteLevel.alphabet())


def test_length_table_returns_correct_length_or_zero():
    pretokens = [f" piece{i}" for i in range(1000)]
    lengths = np.arange(1, 1001) % 300 + 1
    lookup = LengthTable.of(hash_strings(pretokens), lengths)
    actual = lookup.get(pretokens)
    assert ((actual == lengths) | (actual == 0)).all()
    assert np.count_nonzero(actual) > 700
    assert not lookup.get([f" other{i}" for i in range(1000)]).any()
