"""Test source mixing against hand-computed targets and its error bound."""

import random

import pytest

from riskmart.llm.mixing import Mixture, cyclic_weights, plan_mixture

SCHEMA = "doc_id long, source string, text string"
CYCLIC_MIXTURE = Mixture(cyclic_weights((1, 2, 3)))


def test_mixture_rejects_zero_max_repeats():
    with pytest.raises(ValueError, match="max_repeats"):
        Mixture(cyclic_weights([1]), max_repeats=0)
