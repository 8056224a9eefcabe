"""Exact SHAP values for a tree ensemble, using all rows as the background dataset.

A row reaches a leaf if every feature on the path satisfies its split conditions. For each leaf, a
row therefore reduces to a *pattern*: a bitmask of the path features whose conditions it satisfies.
The first pass counts rows per leaf and pattern, and the second explains each row against those
counts. Rows are never compared pairwise, and a leaf of depth d has at most 2**d patterns regardless
of the row count.

Consider a foreground row and a background row where each path feature is satisfied by at least one
of them. If ``a`` features are satisfied only by the foreground row and ``b`` only by the background
row, each of the former contributes (a-1)! b! / (a+b)! of the leaf value, and each of the latter
contributes -a! (b-1)! / (a+b)! of it (Lundberg et al., 2020).
"""

import math
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmart.functions.expressions import aggregate, array_of, quote_identifier
from riskmart.functions.numbers import double_literal
from riskmart.learning.trees import Ensemble, Node
from riskmart.schema import KEY, PROBABILITY, DataError
from riskmart.session import pin, pin_measured, ship_with_tasks

ship_with_tasks(__name__)

# Limits the size of the broadcast background, which takes 16 bytes per pattern.
MAX_PATTERNS = 5_000_000

_MAX_PATH_FEATURES = 62
_PAIRS_PER_BATCH = 1 << 20


class _SerializableModel(NamedTuple):
    """The ensemble fields that are serialized and sent to executors."""

    feature_names: list[str]
    base_margin: float
    trees: list[list[Node]]


def explain(
    encoded_df: DataFrame, columns: Collection[str], ensemble: Ensemble
) -> DataFrame:
    """Return the probability, ``margin``, ``mean_margin`` and SHAP ``contributions`` for each row.

    There is one contribution per model feature; together with the mean margin they sum to the
    margin. Null, NaN and features not in ``columns`` are treated as missing.
    """
    model = _SerializableModel(
        ensemble.feature_names, ensemble.base_margin, ensemble.trees
    )
    feature_exprs = (
        f"double({quote_identifier(n) if n in columns else 'NULL'})"
        for n in model.feature_names
    )
    features_df = pin(
        encoded_df.selectExpr(
            KEY, f"{array_of(feature_exprs)}::ARRAY<DOUBLE> AS values"
        )
    )
    background, mean_margin = _compute_background(features_df, model)
    background_bc = features_df.sparkSession.sparkContext.broadcast(background)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins, contributions = _compute_shap_values(
                model, _columns(batch), background_bc.value
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(contributions)
            row_contributions = pa.ListArray.from_arrays(
                offsets, contributions.T.ravel()
            )
            yield pa.record_batch(
                {KEY: batch[KEY], "margin": margins, "contributions": row_contributions}
            )

    output_schema = f"{KEY} long, margin double, contributions array<double>"
    explained_df = features_df.mapInArrow(explain_batches, output_schema)
    return explained_df.selectExpr(
        KEY,
        f"1 / (1 + exp(-margin)) AS {PROBABILITY}",
        "margin",
        f"{double_literal(mean_margin)} AS mean_margin",
        "contributions",
    )


def _compute_background(
    features_df: DataFrame, model: _SerializableModel
) -> tuple[list[tuple], float]:
    """Return each leaf's observed patterns with their relative frequencies, and the mean margin."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf_stats = []
            for leaf_idx, (leaf_value, features, patterns) in enumerate(
                _iter_leaf_paths(model, _columns(batch))
            ):
                unique_patterns, n = np.unique_counts(patterns)
                margin_sums = (
                    leaf_value * n * (unique_patterns == 2 ** len(features) - 1)
                )
                leaf_stats.append(
                    (np.full(len(n), leaf_idx), unique_patterns, n, margin_sums)
                )
            if leaf_stats:
                columns = [
                    np.concatenate(arrays) for arrays in zip(*leaf_stats, strict=True)
                ]
                yield pa.record_batch(columns, ["leaf", "pattern", "n", "added"])

    partial_counts_df = features_df.mapInArrow(
        count_patterns, "leaf long, pattern long, n long, added double"
    )
    counts_df, metrics = pin_measured(
        aggregate(
            partial_counts_df, ["leaf", "pattern"], "sum(n) AS n", "sum(added) AS added"
        ),
        patterns="count(*)",
        mean="coalesce(sum(added) / sum(if(leaf = 0, n, 0)), 0)",
    )
    if metrics["patterns"] > MAX_PATTERNS:
        raise DataError(
            f"the trees are too deep to explain: {metrics['patterns']} patterns occur"
        )
    table = counts_df.toArrow().sort_by(
        [("leaf", "ascending"), ("pattern", "ascending")]
    )
    leaf_offsets = np.flatnonzero(np.diff(table["leaf"])) + 1
    patterns, counts = (
        np.split(table[name].to_numpy(), leaf_offsets) for name in ("pattern", "n")
    )
    frequencies = (n / n.sum() for n in counts)
    return (
        list(zip(patterns, frequencies, strict=True)),
        model.base_margin + metrics["mean"],
    )


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["values"].flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), len(values) // len(batch)).T.copy()


def _iter_leaf_paths(
    model: _SerializableModel, columns: np.ndarray
) -> Iterator[tuple[float, list[int], np.ndarray]]:
    """Yield the leaf value, feature indices and per-row patterns for each root-to-leaf path."""
    index_by_name = {name: i for i, name in enumerate(model.feature_names)}
    for tree in model.trees:
        stack = [(tree[0], [], np.zeros(columns.shape[1], np.int64))]
        while stack:
            node, features, unsatisfied_mask = stack.pop()
            if node.leaf_value is not None:
                yield node.leaf_value, features, unsatisfied_mask ^ (
                    2 ** len(features) - 1
                )
                continue
            features = list(dict.fromkeys([*features, index_by_name[node.feature]]))
            if len(features) > _MAX_PATH_FEATURES:
                raise ValueError(f"a path has more than {_MAX_PATH_FEATURES} features")
            bit = 1 << features.index(index_by_name[node.feature])
            next_nodes = _route_to_child(node, columns[index_by_name[node.feature]])
            for child in sorted({node.yes_node, node.no_node, node.missing_node}):
                stack.append(
                    (
                        tree[child],
                        features,
                        unsatisfied_mask | (next_nodes != child) * bit,
                    )
                )


def _route_to_child(node: Node, values: np.ndarray) -> np.ndarray:
    is_numeric_split = node.threshold is not None
    meets_condition = (
        values < node.threshold
        if is_numeric_split
        else np.isin(values, node.yes_categories)
    )
    return np.select(
        [np.isnan(values), meets_condition],
        [node.missing_node, node.yes_node],
        node.no_node,
    )


def _compute_shap_values(
    model: _SerializableModel, columns: np.ndarray, background: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row margins and a SHAP value matrix of shape (n_features, n_rows)."""
    margins = np.full(columns.shape[1], model.base_margin)
    contributions = np.zeros(columns.shape)
    sizes = range(_MAX_PATH_FEATURES + 1)
    shapley_coeffs = np.array(
        [[1 / (a * math.comb(a + b, a)) if a else 0 for b in sizes] for a in sizes]
    )
    for (leaf_value, features, patterns), (bg_patterns, bg_freqs) in zip(
        _iter_leaf_paths(model, columns), background
    ):
        full_mask = 2 ** len(features) - 1
        bits = 1 << np.arange(len(features))
        margins += leaf_value * (patterns == full_mask)
        unique_patterns, inverse_indices = np.unique_inverse(patterns)
        shap_chunks = []
        num_chunks = 1 + unique_patterns.size * bg_patterns.size // _PAIRS_PER_BATCH
        for fg_patterns in np.array_split(unique_patterns[:, None], num_chunks):
            a, b = np.bitwise_count(full_mask ^ bg_patterns), np.bitwise_count(
                full_mask ^ fg_patterns
            )
            weights = leaf_value * bg_freqs * (fg_patterns | bg_patterns == full_mask)
            gains = (weights * shapley_coeffs[a, b]) @ (
                bg_patterns[:, None] & bits == 0
            )
            shap_chunks.append(
                gains
                - (weights * shapley_coeffs[b, a]).sum(1, keepdims=True)
                * (fg_patterns & bits == 0)
            )
        contributions[features] += np.vstack(shap_chunks).T.take(
            inverse_indices, axis=1
        )
    return margins, contributions
