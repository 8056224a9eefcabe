"""Histogram-based tree growth: aggregate gradients per bin, then find the best splits.

The root is node 1, and node n has the children 2n (left) and 2n + 1 (right). Bin 0 of every feature
holds missing values. Gradient and hessian are packed into the real and imaginary parts of a complex
number, so a single addition accumulates both.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskmart.learning.trees import sigmoid
from riskmart.session import ship_with_tasks

ship_with_tasks(__name__)

ROOT = 1
# Gradients are quantized to this step, which makes their sums exact and independent of order.
QUANTIZATION_STEP = 2.0**-20

# Shrinks the mean gradient of a small category towards 0 when categories are sorted.
_CATEGORY_SMOOTHING = 10.0
_MIN_GAIN = 1e-6
# Small enough for the working arrays to fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 14
# Up to this many rows, the overhead of one call per column exceeds the cost of the additions.
_SMALL_ROW_COUNT = 1500
_ANY_BIN = 2**31 - 1


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of one gradient-boosted model.

    Attributes:
        rounds: Number of trees.
        learning_rate: Shrinkage applied to each tree's Newton step.
        max_depth: Maximum number of splits from the root to a leaf.
        min_child_weight: Minimum hessian sum in each child of a split.
        row_share: Fraction of rows sampled per tree.
        column_share: Fraction of features sampled per tree.
        min_gain: Minimum gain required to split a node.
        l1: L1 regularization on leaf values.
        l2: L2 regularization on leaf values.
        max_leaf_step: Maximum Newton step of a leaf; 0 for no limit.
        class_weights: Weights of the non-default and default classes.
        features: Features that the model may use; None for all.
        max_bins: Maximum number of bins per numeric feature.
        seed: Random seed for row and column sampling.
    """

    rounds: int
    learning_rate: float
    max_depth: int
    min_child_weight: float = 1.0
    row_share: float = 1.0
    column_share: float = 1.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    max_leaf_step: int = 0
    class_weights: tuple[float, float] = (1.0, 1.0)
    features: tuple[str, ...] | None = None
    max_bins: int = 255
    seed: int = 42


class BinLayout(NamedTuple):
    """The bin count and split type of each feature."""

    sizes: np.ndarray
    is_category: np.ndarray
    is_one_hot: np.ndarray

    @property
    def bin_type(self) -> np.dtype:
        """The smallest unsigned dtype that can hold every bin index."""
        return np.min_scalar_type(self.sizes.max() - 1)


class BinnedRows(NamedTuple):
    """Training rows: bins per feature, labels, random sampling keys and one model's log-odds.

    ``copies`` is the number of identical cases that each row represents.
    """

    bins: np.ndarray
    labels: np.ndarray
    tickets: np.ndarray
    copies: np.ndarray
    margins: np.ndarray


class Split(NamedTuple):
    """A split and its child sums. Bins from ``low`` to ``high`` and any ``members`` go left."""

    gain: float
    feature: int
    low: int
    high: int
    members: np.ndarray | None
    left: complex
    right: complex


class TreeRouter(NamedTuple):
    """An array-based tree for vectorized traversal. Leaves link back to themselves.

    From a node's start offset, ``links`` holds the next node for each bin of the node's feature.
    """

    features: np.ndarray
    starts: np.ndarray
    links: np.ndarray
    values: np.ndarray
    depth: int

    def places(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the leaf node that each row reaches."""
        row_indices = np.arange(bins.shape[1])
        column_offsets = self.features * bins.shape[1]
        node_indices = self.links.take(bins[self.features[0]]).astype(np.intp)
        for _ in range(self.depth - 1):
            row_bins = bins.take(column_offsets.take(node_indices) + row_indices)
            node_indices = self.links.take(
                self.starts.take(node_indices) + row_bins
            ).astype(np.intp)
        return node_indices

    def leaf_values(self, bins: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's log-odds."""
        return self.values.take(self.places(bins))


class CompactTree(NamedTuple):
    """The minimal data needed to evaluate a tree, small enough to serialize with every task."""

    tests: np.ndarray
    members: dict[int, np.ndarray]
    values: np.ndarray
    depth: int

    def router(self, layout: BinLayout) -> TreeRouter:
        """Build a router by precomputing each node's child for every bin."""
        features, lows, highs, left_children = self.tests
        sizes = layout.sizes[features]
        starts = np.cumsum(sizes) - sizes
        stops = np.minimum(highs + 1, sizes)
        children = (left_children[:, None] + [1, 0, 1]).astype(
            np.min_scalar_type(len(sizes))
        )
        links = children.repeat(
            np.column_stack([lows, stops - lows, sizes - stops]).ravel()
        )
        for node_idx, bins in self.members.items():
            links[starts[node_idx] :].put(bins, left_children[node_idx])
        return TreeRouter(features, starts, links, self.values, self.depth)


@dataclass(frozen=True)
class Tree:
    """The state of a tree during level-wise growth.

    Attributes:
        settings: The model's hyperparameters.
        columns: Sorted indices of the features available for splitting.
        salt: Makes row sampling deterministic, so that retried tasks select the same rows.
        totals: The gradient and hessian sums of every node so far.
        splits: The split of every internal node.
        open: The nodes of the deepest level that can still be split.
        parents: The open nodes of the previous level, whose histograms are cached.
    """

    settings: BoostingParams
    columns: np.ndarray
    salt: np.uint64
    totals: dict[int, complex] = field(default_factory=lambda: {ROOT: 0j})
    splits: dict[int, Split] = field(default_factory=dict)
    open: tuple[int, ...] = (ROOT,)
    parents: tuple[int, ...] = ()

    def with_level(
        self, totals: Sequence[complex], splits: Sequence[Split | None]
    ) -> "Tree":
        """Return the tree grown by one level, given each open node's sums and best split if any."""
        new_splits = {
            node: split for node, split in zip(self.open, splits, strict=True) if split
        }
        children = {}
        for node, split in new_splits.items():
            children |= {2 * node: split.left, 2 * node + 1: split.right}
        open_nodes = (
            node
            for node, total in children.items()
            if node < 2**self.settings.max_depth
            and total.imag >= 2 * self._least_weight()
        )
        totals = self.totals | dict(zip(self.open, totals, strict=True)) | children
        return replace(
            self,
            totals=totals,
            splits=self.splits | new_splits,
            open=tuple(open_nodes),
            parents=self.open,
        )

    def leaf_values(self) -> np.ndarray:
        """Return each node's value as a leaf: its Newton step scaled by the learning rate."""
        params = self.settings
        totals = np.array(list(self.totals.values()))
        steps = self._pull(totals.real) / (
            totals.imag + max(params.l2, QUANTIZATION_STEP)
        )
        steps = np.minimum(steps, params.max_leaf_step or np.inf)
        return -params.learning_rate * np.sign(totals.real) * steps

    def outline(self) -> CompactTree:
        """Return the current tree in compact form, with its nodes in the order of ``totals``."""
        node_indices = {node: idx for idx, node in enumerate(self.totals)}
        conditions = [(0, 0, _ANY_BIN, idx) for idx in node_indices.values()]
        members = {}
        for node, split in self.splits.items():
            conditions[node_indices[node]] = (
                split.feature,
                split.low,
                split.high,
                node_indices[2 * node],
            )
            if split.members is not None:
                members[node_indices[node]] = split.members
        depth = max(node_indices).bit_length() - 1
        return CompactTree(
            np.array(conditions).T.copy(), members, self.leaf_values(), depth
        )

    def histograms(self, blocks: Iterable[BinnedRows], layout: BinLayout) -> np.ndarray:
        """Build a gradient histogram over the tree's columns for each of :meth:`summed_nodes`."""
        nodes = self.summed_nodes()
        router = self.outline().router(layout)
        node_slots = np.array([nodes.get(node, -1) for node in self.totals])
        sizes = layout.sizes[self.columns]
        column_offsets = np.cumsum(sizes) - sizes
        sums = np.zeros((len(nodes), sizes.sum()), complex)
        for rows in blocks:
            slots = node_slots.take(router.places(rows.bins))
            is_sampled = self.salt * rows.tickets >> 32 < round(
                self.settings.row_share * 2**32
            )
            row_indices = np.flatnonzero(is_sampled & (slots >= 0))
            gradients = self._gradients(rows, row_indices)
            node_offsets = slots.take(row_indices) * sums.shape[1]
            _accumulate_histograms(
                sums.ravel(),
                rows.bins,
                self.columns,
                column_offsets,
                row_indices,
                node_offsets,
                gradients,
            )
        return sums

    def summed_nodes(self) -> dict[int, int]:
        """Assign a slot to each node to aggregate: of two siblings, only the smaller by hessian."""
        nodes = self.open
        if self.parents:
            nodes = {
                min(n, n ^ 1, key=lambda node: (self.totals[node].imag, node))
                for n in nodes
            }
        return {node: slot for slot, node in enumerate(sorted(nodes))}

    def open_histograms(
        self, aggregated: np.ndarray, parents: np.ndarray | None
    ) -> np.ndarray:
        """Return the open nodes' histograms, deriving larger siblings by histogram subtraction."""
        slots = self.summed_nodes()
        histograms = aggregated[
            [slots.get(node, slots.get(node ^ 1)) for node in self.open]
        ]
        for node, histogram in zip(self.open, histograms, strict=True):
            if node not in slots:
                np.subtract(
                    parents[self.parents.index(node // 2)], histogram, out=histogram
                )
        return histograms

    def decide(
        self, histograms: np.ndarray, layout: BinLayout, columns: np.ndarray
    ) -> tuple[list[complex], list[Split | None]]:
        """Return each open node's sums and best split on ``columns`` (None if gain is too low)."""
        num_batches = math.ceil(
            np.count_nonzero(is_filled := histograms.imag > 0) / _CELLS_PER_BATCH
        )
        batch_size = math.ceil(len(histograms) / max(num_batches, 1))
        totals = []
        splits = []
        for start in range(0, len(histograms), batch_size):
            nodes = slice(start, start + batch_size)
            cells = _FilledCells(histograms[nodes], is_filled[nodes], layout, columns)
            totals += cells.totals.tolist()
            splits += self._best_splits(cells)
        return totals, splits

    def _best_splits(self, cells: "_FilledCells") -> Iterator[Split | None]:
        scores = missing_left_scores = self._split_worths(cells.left, cells.whole)
        # Numeric features are scored twice, with missing values sent left and then right.
        if cells.missing is not None:
            scores = np.maximum(
                scores, self._split_worths(cells.left - cells.missing, cells.whole)
            )
        parent_scores = self._worth(_parts(cells.totals)).tolist()
        for (start, stop), parent_score in zip(
            pairwise(cells.node_bounds), parent_scores, strict=True
        ):
            best_idx = (
                start + int(scores[start:stop].argmax()) if start < stop else None
            )
            gain = 0.0 if best_idx is None else scores.item(best_idx) - parent_score
            if gain > max(self.settings.min_gain, _MIN_GAIN):
                yield cells.split(
                    best_idx,
                    gain,
                    scores.item(best_idx) > missing_left_scores.item(best_idx),
                )
            else:
                yield None

    def _gradients(self, rows: BinnedRows, row_indices: np.ndarray) -> np.ndarray:
        """Compute the selected rows' weighted log-loss gradients and hessians, times ``copies``."""
        probability = sigmoid(rows.margins.take(row_indices))
        labels = rows.labels.take(row_indices)
        weights = (np.array(self.settings.class_weights) / QUANTIZATION_STEP).take(
            labels
        )
        gradients = np.empty(len(row_indices), complex)
        scale = rows.copies.take(row_indices) * QUANTIZATION_STEP
        gradients.real = np.rint(weights * (probability - labels)) * scale
        gradients.imag = (
            np.floor(weights * probability * (1 - probability)) + 1
        ) * scale
        return gradients

    def _split_worths(self, left: np.ndarray, parent: np.ndarray) -> np.ndarray:
        right = parent - left
        meets_min_weight = np.minimum(left[1], right[1]) >= self._least_weight()
        scores = self._worth(left)
        scores += self._worth(right)
        scores *= meets_min_weight
        return scores

    def _worth(self, parts: np.ndarray) -> np.ndarray:
        score = self._pull(parts[0])
        score *= score
        score /= parts[1] + max(self.settings.l2, QUANTIZATION_STEP)
        return score

    def _pull(self, gradients: np.ndarray) -> np.ndarray:
        magnitudes = np.abs(gradients)
        if self.settings.l1:
            magnitudes -= self.settings.l1
            np.maximum(magnitudes, 0, out=magnitudes)
        return magnitudes

    def _least_weight(self) -> float:
        return max(self.settings.min_child_weight, QUANTIZATION_STEP)


def _accumulate_histograms(
    sums: np.ndarray,
    bins: np.ndarray,
    columns: np.ndarray,
    column_offsets: np.ndarray,
    row_indices: np.ndarray,
    node_offsets: np.ndarray,
    gradients: np.ndarray,
) -> None:
    """Add each selected row's gradient to ``sums`` at node offset + column offset + bin."""
    if len(row_indices) <= _SMALL_ROW_COUNT:
        cells = column_offsets[:, None] + node_offsets
        cells += bins[columns].take(row_indices, axis=1)
        np.add.at(sums, cells.ravel(), np.tile(gradients, len(columns)))
    else:
        for column, offset in zip(
            columns.tolist(), column_offsets.tolist(), strict=True
        ):
            np.add.at(
                sums[offset:],
                node_offsets + bins[column].take(row_indices, mode="wrap"),
                gradients,
            )


def _parts(sums: np.ndarray) -> np.ndarray:
    """Unpack complex sums into contiguous gradient and hessian rows for faster arithmetic."""
    return np.array([sums.real, sums.imag])


def _segmented_argsort(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort each consecutive segment of ``values``.

    Uses three simpler sorts because a stable sort of floats takes several times as long.
    """
    order = values.argsort()
    segment_ids = np.arange(
        len(lengths), dtype=np.min_scalar_type(len(lengths))
    ).repeat(lengths)
    order = order.take(segment_ids.take(order).argsort(kind="stable"))
    sorted_values = values.take(order)
    ranks = np.zeros(len(values), np.int64)
    np.cumsum(
        (sorted_values[1:] != sorted_values[:-1])
        | (segment_ids[1:] != segment_ids[:-1]),
        out=ranks[1:],
    )
    ranks *= len(values)
    return np.sort(ranks + order) - ranks


class _FilledCells:
    """The non-empty histogram cells of a batch of nodes, which are their candidate split points.

    The cells of one node and feature form a segment. Per-cell sums are unpacked by :func:`_parts`.

    Attributes:
        totals: Each node's sums.
        node_bounds: The start and end offsets of each node's cells.
        left: Per cell, the cumulative sums within its segment, or its own for a one-hot feature.
        whole: Per cell, the sums of its node.
        missing: Per cell of a numeric feature, the sums of the node's rows where it is missing.
            None if there are no missing numeric values.
    """

    def __init__(
        self,
        histograms: np.ndarray,
        is_filled: np.ndarray,
        layout: BinLayout,
        columns: np.ndarray,
    ):
        self._columns = columns
        sizes, self._is_category, self._is_one_hot = (
            array[columns] for array in layout
        )
        column_offsets = sizes.cumsum() - sizes
        self.totals = histograms[:, : sizes[0]].sum(axis=1)
        self._cells = np.flatnonzero(is_filled)
        self._run_starts = (
            np.arange(len(histograms))[:, None] * sizes.sum() + column_offsets
        ).ravel()
        self._bounds = np.append(
            self._cells.searchsorted(self._run_starts), len(self._cells)
        )
        self._lengths = self._bounds[1:] - self._bounds[:-1]
        self.node_bounds = self._bounds[:: len(columns)].tolist()
        if self._is_category.any():
            self._sort_categories(histograms)

        sums = histograms.take(self._cells)
        segment_totals = self.totals.repeat(len(columns))
        one_hot_cells = (
            self._cells_of(self._is_one_hot) if self._is_one_hot.any() else slice(0)
        )
        one_hot_sums = sums[one_hot_cells]
        segments = np.flatnonzero(self._lengths)
        # Subtract the previous segment's total so that the cumulative sum resets at each segment.
        sums[self._bounds[segments[1:]]] -= segment_totals[segments[:-1]]
        sums.cumsum(out=sums)
        sums[one_hot_cells] = one_hot_sums
        self.left, self.whole = _parts(sums), _parts(segment_totals).repeat(
            self._lengths, axis=1
        )
        missing = (
            histograms[:, column_offsets] * ~(self._is_category | self._is_one_hot)
        ).ravel()
        self.missing = (
            _parts(missing).repeat(self._lengths, axis=1) if missing.any() else None
        )

    def split(self, cell_idx: int, gain: float, missing_goes_right: bool) -> Split:
        """Build the split for the candidate whose left side ends at ``cell_idx``."""
        segment = int(self._bounds.searchsorted(cell_idx, "right")) - 1
        column = segment % len(self._columns)
        last_bin = self._cells.item(cell_idx) - self._run_starts.item(segment)
        left = complex(*self.left[:, cell_idx].tolist())
        parent = complex(*self.whole[:, cell_idx].tolist())
        if missing_goes_right:
            left -= complex(*self.missing[:, cell_idx].tolist())
        rule = (
            last_bin if self._is_one_hot[column] else int(missing_goes_right),
            last_bin,
            None,
        )
        if self._is_category[column]:
            # List the side with the smaller hessian sum, so unseen categories go to the larger.
            member_slice = slice(self._bounds[segment], cell_idx + 1)
            if 2 * left.imag > parent.imag:
                member_slice = slice(cell_idx + 1, self._bounds[segment + 1])
                left = parent - left
            members = self._cells[member_slice] - self._run_starts[segment]
            rule = (
                1,
                0,
                np.sort(
                    members.astype(np.min_scalar_type(members.max())), kind="stable"
                ),
            )
        return Split(gain, int(self._columns[column]), *rule, left, parent - left)

    def _sort_categories(self, histograms: np.ndarray) -> None:
        """Sort categories by mean gradient so that they can be split like numeric features."""
        category_cells = self._cells_of(self._is_category)
        sums = histograms.take(self._cells[category_cells])
        means = sums.real / (sums.imag + _CATEGORY_SMOOTHING)
        lengths = self._lengths[np.tile(self._is_category, len(self.totals))]
        self._cells[category_cells] = self._cells.take(
            category_cells.take(_segmented_argsort(means, lengths))
        )

    def _cells_of(self, column_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            np.tile(column_mask, len(self.totals)).repeat(self._lengths)
        )
