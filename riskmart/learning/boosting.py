"""Gradient-boosted trees for default prediction, trained by iterative aggregation on Spark.

Unlike MLlib's ``GBTClassifier``, this supports missing values, leaf regularization and early
stopping on AUC. Trees are grown sequentially: every split is chosen from gradients that reflect
all earlier trees. Models trained together share each pass over the data, so thirty models need no
more Spark jobs than one.

A model depends only on the data and hyperparameters, not on partitioning or task retries.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.learning.binning import fit_layout, to_labelled_rows
from riskmart.learning.encoding import FeatureKind, EncodingRule
from riskmart.learning.growth import BoostingParams, Split, Tree
from riskmart.learning.pace import TaskLimits
from riskmart.learning.passes import Shards
from riskmart.learning.trees import Ensemble, Node
from riskmart.operators.splits import ClassCounts
from riskmart.schema import DataError
from riskmart.session import pin


@dataclass
class _TrainingState:
    """Training state of a single model."""

    settings: BoostingParams
    base_margin: float
    features: list[int]
    finished: list[list[Node]] = field(default_factory=list)

    def seedling(self, ahead: int = 0) -> Tree | None:
        """Initialize the next tree with its feature sample and sampling seed.

        ``ahead`` is an offset in rounds. Returns None if that is beyond the final round.
        """
        round_idx = len(self.finished) + ahead
        if round_idx >= self.settings.rounds:
            return None
        rng = np.random.default_rng([self.settings.seed, round_idx])
        sample_size = max(1, round(self.settings.column_share * len(self.features)))
        sampled_features = np.sort(
            rng.choice(self.features, sample_size, replace=False)
        )
        return Tree(
            self.settings, sampled_features, rng.integers(2**64, dtype=np.uint64) | 1
        )


class Boosting:
    """Trains one or more models on the same encoded data. Use as a context manager."""

    def __init__(
        self,
        train_df: DataFrame,
        rules: Sequence[EncodingRule],
        model_params: Mapping[str, BoostingParams],
        task_limits: TaskLimits = TaskLimits(),
    ):
        class_counts = ClassCounts.of(train_df)
        if not (class_counts.rows and rules):
            raise DataError("there are no training rows or no features to learn from")
        max_bins, *other_max_bins = {
            params.max_bins for params in model_params.values()
        }
        if other_max_bins:
            raise ValueError("models that train together must have the same max_bins")
        self._rules = list(rules)
        self._cuts, layout = fit_layout(train_df, rules, class_counts.rows, max_bins)
        # A category code can appear in thousands of splits, so reuse one Python int per code.
        self._code_of_bin = np.arange(-1, layout.sizes.max() - 1).astype(object)
        self._runs = {
            name: _TrainingState(
                params,
                _base_margin(class_counts, params),
                _get_feature_indices(rules, params),
            )
            for name, params in model_params.items()
        }
        self._growing = self._seedlings()
        labelled_df = to_labelled_rows(train_df, rules)
        row_count = class_counts.rows
        # Duplicates are common when rows outnumber the label and bin combinations. Without row
        # subsampling, identical rows have the same gradient in every round and can be collapsed.
        is_sampled = any(params.row_share < 1 for params in model_params.values())
        if not is_sampled and row_count > 2 * math.prod(layout.sizes.tolist()):
            labelled_df = pin(_collapse_duplicate_rows(labelled_df))
            row_count = labelled_df.count()
        base_margins = [state.base_margin for state in self._runs.values()]
        self._shards = Shards(
            labelled_df, row_count, layout, self._cuts, base_margins, task_limits
        )

    def __enter__(self) -> "Boosting":
        return self

    def __exit__(self, *_) -> None:
        self._shards.release()

    def run(self, until: Callable[[], bool] = lambda: False) -> None:
        """Train until all models are complete or ``until`` returns True. Call again to resume."""
        while self._growing and not until():
            self._do_round()

    def rounds(self, name: str) -> int:
        """Return the number of boosting rounds a model has completed."""
        return len(self._runs[name].finished)

    def is_complete(self, name: str) -> bool:
        """Return whether a model has completed all of its boosting rounds."""
        return self.rounds(name) == self._runs[name].settings.rounds

    def ensemble(self, name: str) -> Ensemble:
        """Return a model's completed trees in the model store format."""
        state = self._runs[name]
        feature_names = [
            self._rules[feature_idx].name for feature_idx in state.features
        ]
        return Ensemble(name, feature_names, state.base_margin, list(state.finished))

    def _do_round(self) -> None:
        trees, next_trees = self._growing, self._seedlings(ahead=1)
        while unfinished := {
            model_idx: tree for model_idx, tree in trees.items() if tree.open
        }:
            if self._shards.is_small and all(
                tree.splits for tree in unfinished.values()
            ):
                trees, next_trees = self._shards.grow_branches(trees, next_trees)
            else:
                trees = trees | self._shards.grow_level(unfinished)
        for model_idx, state in enumerate(self._runs.values()):
            if model_idx in trees:
                state.finished.append(self._nodes(trees[model_idx]))
        self._shards.add({model_idx: trees[model_idx] for model_idx in next_trees})
        self._growing = next_trees

    def _seedlings(self, ahead: int = 0) -> dict[int, Tree]:
        trees = (state.seedling(ahead) for state in self._runs.values())
        return {model_idx: tree for model_idx, tree in enumerate(trees) if tree}

    def _nodes(self, tree: Tree) -> list[Node]:
        leaf_values = dict(zip(tree.totals, tree.leaf_values().tolist(), strict=True))
        index_by_id = {node_id: i for i, node_id in enumerate(sorted(leaf_values))}
        return [
            (
                self._split_node(
                    tree.splits[node_id],
                    index_by_id[2 * node_id],
                    index_by_id[2 * node_id + 1],
                )
                if node_id in tree.splits
                else Node(leaf_value=leaf_values[node_id])
            )
            for node_id in index_by_id
        ]

    def _split_node(self, split: Split, left: int, right: int) -> Node:
        rule = self._rules[split.feature]
        bins = [split.low] if split.members is None else split.members
        missing_node = left if bins[0] == 0 else right
        if rule.kind == FeatureKind.NUMBER:
            thresholds = [
                -sys.float_info.max,
                *self._cuts[split.feature],
                sys.float_info.max,
            ]
            return Node(
                rule.name,
                thresholds[split.high],
                left,
                right,
                missing_node,
                gain=split.gain,
            )
        codes = self._code_of_bin.take(bins[int(missing_node == left) :]).tolist()
        return Node(rule.name, None, left, right, missing_node, None, codes, split.gain)


def _collapse_duplicate_rows(df: DataFrame) -> DataFrame:
    grouped = df.groupBy("label", "values")
    return grouped.agg(F.min("ticket").alias("ticket"), F.sum("copies").alias("copies"))


def _get_feature_indices(
    rules: Sequence[EncodingRule], params: BoostingParams
) -> list[int]:
    names = [rule.name for rule in rules]
    return sorted(map(names.index, params.features or names))


def _base_margin(class_counts: ClassCounts, params: BoostingParams) -> float:
    neg_weight, pos_weight = params.class_weights
    return math.log(
        max(pos_weight * class_counts.positives, 0.5)
        / max(neg_weight * class_counts.negatives, 0.5)
    )
