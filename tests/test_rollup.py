"""Test per-case aggregations and merges on handwritten rows."""

import pytest

from riskmart.operators import blocks
from riskmart.operators.rollup import Feature, Stat
from tests.support import NAN

POOLED_FEATURES = [
    Feature("rows", Stat.COUNT),
    *(
        Feature(stat.value, stat, "x")
        for stat in (Stat.MAX, Stat.MIN, Stat.SUM, Stat.MEAN)
    ),
]
CHUNK_AWARE_FEATURES = [
    *POOLED_FEATURES,
    Feature("chunk_mean", Stat.MEAN_OF_CHUNK_MEANS, "x"),
    Feature("chunks", Stat.CHUNK_COUNT),
]
HISTORY = {
    1: [(0, 1.0), (0, 3.0), (1, 8.0), (2, None)],
    2: [(0, None), (0, None)],
    3: [(0, NAN), (1, -1.0)],
    4: [(0, NAN), (0, None)],
}
EXPECTED = [
    (1, 4, 8.0, 1.0, 12.0, 4.0, 5.0, 3),
    (2, 2, None, None, 0.0, None, None, 1),
    (3, 2, -1.0, -1.0, NAN, NAN, NAN, 2),
    (4, 2, NAN, NAN, NAN, NAN, NAN, 1),
]


def test_block_column_counts():
    expected_counts = [
        (blocks.PERSON, 8),
        (blocks.APPLPREV, 10),
        (blocks.BUREAU_B, 26),
        (blocks.BUREAU_A1, 85),
        (blocks.BUREAU_A1_LIGHT, 33),
        (blocks.BUREAU_A2_LIGHT, 19),
    ]
    assert all(len(set(block.columns)) == count for block, count in expected_counts)
