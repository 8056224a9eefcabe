"""Tree ensemble representation for the model store, and ensemble scoring.

An ensemble is a row of ``model_name``, ``feature_names``, ``base_margin`` and ``trees``. Each tree
is a list of nodes, root first. A leaf has only ``leaf_value``. A split node routes a missing
value to ``missing_node``, a value below ``threshold`` (or in ``yes_categories``, if set)
to ``yes_node``, and all other values to ``no_node``.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.expressions import array_of, quote_identifier
from riskmart.schema import MODEL, DataError
from riskmart.session import ship_with_tasks, small_frame

ship_with_tasks(__name__)

# Limit on nodes loaded at once. Models are serialized to every task, at about 40 bytes per node.
MAX_LOADED_NODES = 2_000_000
# Models are scored in groups of about this many nodes, so the number of models is unlimited.
MAX_NODES_PER_GROUP = 250_000

# Small enough for a batch's feature values to stay in the CPU cache across trees.
_ROWS_PER_BATCH = 2048

STORE_SCHEMA = """
    model_name string, feature_names array<string>, base_margin double,
    trees array<array<struct<
        feature: string, threshold: double, yes_node: int, no_node: int, missing_node: int,
        leaf_value: double, yes_categories: array<int>, gain: double>>>
"""


class Node(NamedTuple):
    """A split or leaf node. ``gain`` is the split's reduction in training loss, if known."""

    feature: str | None = None
    threshold: float | None = None
    yes_node: int | None = None
    no_node: int | None = None
    missing_node: int | None = None
    leaf_value: float | None = None
    yes_categories: list[int] | None = None
    gain: float | None = None


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose leaf values and base margin sum to the log-odds of default."""

    model_name: str
    feature_names: list[str]
    base_margin: float
    trees: list[list[Node]]

    def splits(self) -> Iterator[Node]:
        """Iterate over all non-leaf nodes."""
        return (node for tree in self.trees for node in tree if node.leaf_value is None)

    def node_count(self) -> int:
        """Return the total number of split and leaf nodes."""
        return sum(map(len, self.trees))

    def used_features(self) -> set[str]:
        """Return the features used in at least one split."""
        return {node.feature for node in self.splits()}

    def first(self, num_rounds: int) -> "Ensemble":
        """Return the model truncated to its first ``num_rounds`` boosting rounds."""
        return replace(self, trees=self.trees[:num_rounds])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the ensemble to a single-row DataFrame with the model store schema."""
        trees = [[node._asdict() for node in tree] for tree in self.trees]
        row = (self.model_name, self.feature_names, self.base_margin, trees)
        return small_frame(spark, [row], STORE_SCHEMA)

    def probability(self, columns: Collection[str]) -> Column:
        """Return the probability of default.

        Nulls, NaNs and features not in ``columns`` are treated as missing values.
        """
        return self.staged_probabilities(columns, len(self.trees))[0]

    def staged_probabilities(
        self, columns: Collection[str], first_round: int = 1
    ) -> Column:
        """Return an array of the probabilities after each round, from ``first_round`` onward.

        Only features used in a split are passed to the UDF, so Spark prunes the other columns.
        """
        scorer = _EnsembleScorer(
            self.base_margin, self.trees, self.used_features().intersection(columns)
        )

        def score(rows: pa.Array) -> pa.Array:
            values = (
                rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, scorer.width)
            )
            staged_probs = scorer.probabilities(values, first_round)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * staged_probs.shape[1]
            return pa.ListArray.from_arrays(offsets, staged_probs.ravel())

        features_sql = array_of(
            f"double({name})"
            for name in [*map(quote_identifier, scorer.features), "NULL"]
        )
        return F.arrow_udf(score, "array<double>")(F.expr(features_sql))

    def probability_from_map(self, feature_map: Column, fill_value: float) -> Column:
        """Return the probability of default, using ``fill_value`` for features not in the map."""
        scorer = _EnsembleScorer(self.base_margin, self.trees, self.used_features())

        def score(names: pa.Array, map_values: pa.Array) -> pa.Array:
            feature_indices = pc.index_in(
                names.flatten(), pa.array(scorer.features, names.type.value_type)
            )
            row_indices = pc.list_parent_indices(names).to_numpy()
            values = np.full((len(names), scorer.width), fill_value)
            values[row_indices, feature_indices.fill_null(-1).to_numpy()] = np.asarray(
                map_values.flatten()
            )
            return pa.array(scorer.probabilities(values, len(scorer.trees)).ravel())

        return F.arrow_udf(score, "double")(
            F.map_keys(feature_map), F.map_values(feature_map)
        )


def load_ensembles(
    store_df: DataFrame, names: Sequence[str] | None = None
) -> dict[str, Ensemble]:
    """Load the given models (all by default), keyed by name, enforcing ``MAX_LOADED_NODES``."""
    selected_df = (
        store_df if names is None else store_df.filter(F.col(MODEL).isin(*names))
    )
    num_nodes = selected_df.agg(F.sum(F.size(F.flatten("trees")))).first()[0] or 0
    if num_nodes > MAX_LOADED_NODES:
        raise DataError(
            f"the models have {num_nodes} nodes; at most {MAX_LOADED_NODES} can be loaded"
        )
    models = {
        row[MODEL]: Ensemble(
            row[MODEL],
            row["feature_names"],
            row["base_margin"],
            [[Node(**node) for node in tree] for tree in row["trees"]],
        )
        for row in selected_df.toArrow().to_pylist()
    }
    if missing_names := sorted(set(names or ()) - models.keys()):
        raise DataError(f"the model store lacks: {', '.join(missing_names)}")
    return dict(sorted(models.items()))


def load_ensemble_groups(store_df: DataFrame) -> Iterator[dict[str, Ensemble]]:
    """Lazily load all models in groups to limit memory. An empty store yields one empty group."""
    node_counts = dict(
        sorted(store_df.select(MODEL, F.size(F.flatten("trees"))).collect())
    )
    return (
        load_ensembles(store_df, names) for names in group_by_node_count(node_counts)
    )


def group_by_node_count(node_counts: Mapping[str, int]) -> list[list[str]]:
    """Split model names into consecutive groups of up to ``MAX_NODES_PER_GROUP`` nodes.

    A model that exceeds the limit gets its own group.
    """
    groups, nodes_in_group = [[]], 0
    for name, count in node_counts.items():
        if groups[-1] and nodes_in_group + count > MAX_NODES_PER_GROUP:
            groups.append([])
            nodes_in_group = 0
        groups[-1].append(name)
        nodes_in_group += count
    return groups


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margin))


class _EnsembleScorer:
    """Ensemble scorer serialized to tasks. Its input has a column per feature plus a placeholder.

    Scoring runs in Python because thousands of nested CASE expressions would exceed JVM
    compilation limits.
    """

    def __init__(self, base_margin: float, trees: list[list[Node]], features: set[str]):
        self.features = sorted(features)
        self.width = len(features) + 1
        feature_indices = {name: index for index, name in enumerate(self.features)}
        self.base_margin = base_margin
        self.trees = [_TreeEvaluator(tree, feature_indices) for tree in trees]

    def probabilities(self, values: np.ndarray, first_round: int) -> np.ndarray:
        """Return each row's probability after every round from ``first_round`` onward."""
        staged_margins = np.empty((len(values), len(self.trees) + 1 - first_round))
        for start in range(0, len(values), _ROWS_PER_BATCH):
            batch = values[start : start + _ROWS_PER_BATCH]
            leaf_values = (tree.leaf_values(batch) for tree in self.trees)
            margins = accumulate(
                leaf_values, initial=np.full(len(batch), self.base_margin)
            )
            for stage, margin in enumerate(islice(margins, first_round, None)):
                staged_margins[start : start + len(batch), stage] = margin
        return sigmoid(staged_margins)


class _TreeEvaluator:
    """An array-based tree for vectorized traversal. Leaf nodes point to themselves."""

    def __init__(self, nodes: list[Node], feature_indices: dict[str, int]):
        self.position = np.array(
            [feature_indices.get(node.feature, len(feature_indices)) for node in nodes]
        )
        self.threshold = np.array([node.threshold for node in nodes], dtype=float)
        self.leaf = np.array([node.leaf_value for node in nodes], dtype=float)
        self.links = np.repeat(np.arange(len(nodes)), 3)
        depths = [0] * len(nodes)
        for index, node in enumerate(nodes):
            if node.leaf_value is not None:
                self.position[index] = 0
                continue
            children = (node.no_node, node.yes_node, node.missing_node)
            self.links[3 * index : 3 * index + 3] = children
            for child in children:
                depths[child] = max(depths[child], depths[index] + 1)
        node_categories = [node.yes_categories for node in nodes]
        self.categories = (
            _CategorySets(node_categories) if any(node_categories) else None
        )
        self.depth = max(depths)

    def leaf_values(self, rows: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        row_offsets = np.arange(0, rows.size, rows.shape[1])
        nodes = np.zeros(len(rows), dtype=np.intp)
        for _ in range(self.depth):
            values = rows.take(row_offsets + self.position.take(nodes))
            is_missing = np.isnan(values)
            is_yes_branch = values < self.threshold.take(nodes)
            if self.categories:
                is_yes_branch |= self.categories.contain(nodes, values)
            nodes = self.links.take(3 * nodes + is_yes_branch + 2 * is_missing)
        return self.leaf.take(nodes)


class _CategorySets:
    """Per-node category bitsets for constant-time membership tests.

    Each node has one bit per category code, from its minimum code - 1 to its maximum code + 1.
    """

    def __init__(self, node_categories: Sequence[list[int] | None]):
        codes_by_node = {
            node: np.array(codes) for node, codes in enumerate(node_categories) if codes
        }
        self.below, self.above = np.zeros((2, len(node_categories)))
        for node, codes in codes_by_node.items():
            self.below[node], self.above[node] = codes.min() - 1, codes.max() + 1
        end_offsets = np.cumsum(self.above - self.below + 1)
        self.offsets = (end_offsets - 1 - self.above).astype(np.intp)
        is_member = np.zeros(int(end_offsets[-1]), bool)
        for node, codes in codes_by_node.items():
            is_member[self.offsets[node] + codes] = True
        self.bits = np.packbits(is_member, bitorder="little")

    def contain(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return whether each value is in its node's category set. Missing values never match."""
        codes = np.fmin(np.fmax(values, self.below.take(nodes)), self.above.take(nodes))
        bit_indices = self.offsets.take(nodes) + codes.astype(np.intp)
        return (
            self.bits.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)
