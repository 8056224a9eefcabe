"""Test the boosting loop and tree scoring against single-machine reference implementations."""

import math
from dataclasses import replace

import numpy as np
import pytest

from riskmart.learning import trees
from riskmart.learning.encoding import EncodingRule, fit_native
from riskmart.learning.growth import BinLayout
from riskmart.learning.pace import TaskLimits
from riskmart.learning.trees import Ensemble, Node, sigmoid

NUM_ROWS = 3000
NUMERIC_RULES = [EncodingRule(name, "double") for name in ("a", "b", "c")]
# Simulate a medium table: many shards and feature ranges, with one pass per tree level.
MEDIUM_DATA_CONFIG = TaskLimits(
    max_shard_bytes=20_000, max_range_cells=16, small_table_rows=0
)
# Simulate a large table, which also shuffles its histograms.
LARGE_DATA_CONFIG = replace(MEDIUM_DATA_CONFIG, max_collected_bytes=0)
RISKY_CODES = [1, 4, 6]


@pytest.fixture(scope="module")
def sample():
    """Generate data with informative missing values and low cardinality for lossless binning."""
    rng = np.random.default_rng(11)
    features = rng.integers(0, 8, (NUM_ROWS, 4)).astype(float)
    missing = rng.random(NUM_ROWS) < 0.15
    risk = (
        0.4 * features[:, 0]
        - 0.3 * features[:, 1]
        + missing
        + 3 * np.isin(features[:, 3], RISKY_CODES)
    )
    features[missing, 0] = np.nan
    return features, (rng.random(NUM_ROWS) < sigmoid(risk - 3)).astype(int)


def log_loss(labels, probability):
    return -np.log(np.where(labels == 1, probability, 1 - probability)).mean()


def exhaustive_boosting(features, labels, params):
    """Run Newton boosting, trying every threshold with missing values on either side."""
    weights = np.array(params.class_weights)[labels]
    margin = np.full(
        NUM_ROWS, math.log(weights[labels == 1].sum() / weights[labels == 0].sum())
    )

    def grow_tree(node_mask, depth, grad, hess):
        def soft_threshold(mask):
            return max(abs(grad[mask].sum()) - params.l1, 0)

        def leaf_score(mask):
            return soft_threshold(mask) ** 2 / (hess[mask].sum() + params.l2)

        best_gain, best_split = params.min_gain, None
        for column in features.T if depth < params.max_depth else ():
            for threshold in range(9):
                for left_mask in (~(column >= threshold), column < threshold):
                    children = node_mask & left_mask, node_mask & ~left_mask
                    gain = sum(map(leaf_score, children)) - leaf_score(node_mask)
                    min_child_hess = min(hess[child].sum() for child in children)
                    if gain > best_gain and min_child_hess >= params.min_child_weight:
                        best_gain, best_split = gain, children
        if best_split:
            return sum(grow_tree(child, depth + 1, grad, hess) for child in best_split)
        step = min(
            soft_threshold(node_mask) / (hess[node_mask].sum() + params.l2),
            params.max_leaf_step,
        )
        return node_mask * -np.sign(grad[node_mask].sum()) * step * params.learning_rate

    for _ in range(params.rounds):
        p = sigmoid(margin)
        margin += grow_tree(
            np.ones(NUM_ROWS, bool), 0, weights * (p - labels), weights * p * (1 - p)
        )
    return sigmoid(margin)


@pytest.mark.parametrize(
    ("rows", "cores"), [(100, 8), (300_000, 8), (10**10, 8), (10**10, 4000)]
)
def test_shards_and_feature_ranges_respect_task_limits(rows, cores):
    limits = TaskLimits()
    bin_counts = np.full(1000, 256)
    num_shards = limits.shards(rows, 150, cores)
    assert num_shards > 1
    assert rows * 150 / num_shards <= limits.max_shard_bytes
    range_ids = limits.feature_ranges(BinLayout(bin_counts, None, None))
    assert np.bincount(range_ids, bin_counts).max() <= limits.max_range_cells


@pytest.fixture
def stump():
    nodes = [
        Node("x", 1.0, 1, 2, 3),
        *(Node(leaf_value=value) for value in (-1.0, 1.0, 0.25)),
    ]
    return Ensemble("stump", ["x", "unused"], 0.5, [nodes, [Node(leaf_value=-0.5)]])
