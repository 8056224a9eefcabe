"""Test that training and scoring limit compute, memory and payload size without changing results."""

import gc
import pickle
import tracemalloc
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from riskmart.learning import binning, growth, passes, trees
from riskmart.learning.encoding import EncodingRule
from riskmart.learning.growth import BinLayout, BoostingParams, Tree
from riskmart.learning.trees import Node
from riskmart.plans import training

RULES = [EncodingRule("a", "double"), EncodingRule("b", "double")]
SETTINGS = BoostingParams(rounds=2, learning_rate=0.1, max_depth=3)


def seedling(num_columns: int) -> Tree:
    return Tree(SETTINGS, np.arange(num_columns), np.uint64(1))


def make_numeric_layout(num_columns: int, num_bins: int) -> BinLayout:
    return BinLayout(np.full(num_columns, num_bins), *np.zeros((2, num_columns), bool))


@pytest.mark.parametrize(("count", "calls"), [(200, 1), (5000, 40)])
def test_small_batch_histograms_are_vectorized_across_columns(
    count, calls, monkeypatch
):
    bins = np.random.default_rng(4).integers(0, 6, (40, count), np.uint8)
    ones = np.ones(count, np.uint8)
    rows = growth.BinnedRows(
        bins, ones, np.arange(count, dtype=np.uint64), 2 * ones, np.zeros(count)
    )
    add_spy = Mock(wraps=np.add)
    monkeypatch.setattr(growth, "np", SimpleNamespace(**vars(np) | {"add": add_spy}))
    (histogram,) = seedling(40).histograms([rows], make_numeric_layout(40, 6))
    assert (
        -histogram.real == np.hstack([np.bincount(column) for column in bins])
    ).all()
    assert add_spy.at.call_count == calls


def test_scorer_stores_large_category_sets_as_bitsets():
    root_categories = list(range(0, 90_000, 2))
    child_categories = list(range(3, 90_000, 3))
    nodes = [
        Node("x", None, 1, 2, 2, yes_categories=root_categories),
        Node(leaf_value=1.0),
        Node("x", None, 3, 4, 3, yes_categories=child_categories),
        Node(leaf_value=2.0),
        Node("x", 10.0, 5, 6, 6),
        Node(leaf_value=3.0),
        Node(leaf_value=4.0),
    ]
    scorer = trees._EnsembleScorer(0.0, [nodes], {"x"})
    expected_leaves = {
        0: 1,
        89_998: 1,
        3: 2,
        89_997: 2,
        np.nan: 2,
        -2: 3,
        1: 3,
        89_999: 4,
        1e12: 4,
    }
    actual = scorer.probabilities(
        np.array([[code, np.nan] for code in expected_leaves]), 1
    )
    assert actual.ravel() == pytest.approx(
        trees.sigmoid(np.array(list(expected_leaves.values())))
    )
    assert len(pickle.dumps(scorer)) < len(root_categories) + len(child_categories)


def test_split_search_peak_memory_is_below_histogram_size():
    rng, tree = np.random.default_rng(2), seedling(64)
    column_histograms = rng.integers(-9, 9, (32, 256)) + 1j * rng.integers(
        1, 9, (32, 256)
    )
    histograms = np.hstack(
        [rng.permuted(column_histograms, axis=1) for _ in tree.columns]
    )
    layout = make_numeric_layout(64, 256)
    per_node_splits = [
        tree.decide(hist[None], layout, tree.columns)[1][0] for hist in histograms
    ]
    tracemalloc.start()
    _, splits = tree.decide(histograms, layout, tree.columns)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(splits)
    assert splits == per_node_splits
    assert peak_bytes < histograms.nbytes


def test_histograms_serialize_losslessly_in_about_eight_bytes_per_cell():
    quantized = np.random.default_rng(3).integers(1, 2**30, (2, 4, 5000))
    quantized[:, 0, :4] = 2**31 - 1, 2**31, 2**31 + 1, 2**50 + 1
    histograms = (1j * quantized[1] - quantized[0]) * 2.0**-20
    histograms[1, ::7] = 0
    encoded = passes._encode_sparse(histograms)
    assert (
        passes._merge_histograms([(0, encoded), (0, encoded)])[0] == 2 * histograms
    ).all()
    assert len(pickle.dumps(encoded)) < 8.5 * np.count_nonzero(histograms)


def test_high_cardinality_split_serializes_compactly():
    layout = BinLayout(np.array([5000]), np.array([True]), np.array([False]))
    is_risky = np.arange(5000) % 3 == 0
    tree = seedling(1)
    histograms = np.where(is_risky, -1, 1)[None] + 1j
    outline = tree.with_level(*tree.decide(histograms, layout, tree.columns)).outline()
    assert (
        (outline.router(layout).leaf_values(np.arange(5000)[None]) > 0) == is_risky
    ).all()
    assert len(pickle.dumps(outline)) < 3 * is_risky.sum()


@pytest.mark.parametrize("lengths", [[0], [700, 0, 1, 1300], [3] * 400])
def test_category_sort_is_stable_for_equal_gradients(lengths):
    means = np.random.default_rng(1).normal(size=sum(lengths)).round(1)
    expected = np.lexsort((means, np.arange(len(lengths)).repeat(lengths)))
    assert (
        growth._segmented_argsort(means, np.array(lengths)).tolist()
        == expected.tolist()
    )


def test_duplicate_values_are_preaggregated():
    batch = pa.record_batch(
        {"x": [1.5, None, 2.5, 1.5] * 500, "y": pa.nulls(2000, pa.float64())}
    )
    counts = pa.Table.from_batches(binning._count_values(iter([batch, batch])))
    assert counts.to_pydict() == {
        "position": [0, 0],
        "value": [1.5, 2.5],
        "copies": [2000, 1000],
    }
