"""Spark jobs for boosting: passes over cached shards of binned training rows.

For each tree level, every shard builds gradient histograms per node and bin. If their total size is
within a fixed limit they are collected to the driver, so the level is a single-stage job. Otherwise
they are shuffled by model and feature range, and the reducer of each range finds its best splits.
In both cases the merged histograms are cached, so the next level only needs to aggregate the
sibling with the smaller hessian sum (histogram subtraction).

There are thousands of such passes, and planning a query costs more than running one. Like MLlib's
learners, they therefore use RDDs. Records hold only arrays and other plain values, which workers
can deserialize without this package.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from riskmart.learning.growth import (
    QUANTIZATION_STEP,
    BinLayout,
    CompactTree,
    TreeRouter,
    BinnedRows,
    BoostingParams,
    Split,
    Tree,
)
from riskmart.learning.pace import TaskLimits
from riskmart.session import Prepackaged, shared_dir, ship_with_tasks

ship_with_tasks(__name__)

# Maximum number of shards whose histograms one task merges.
MERGE_FAN_IN = 64

_RANGES_PER_TASK = 8
_SERIALIZED_CELL_BYTES = 2 * np.dtype(np.int32).itemsize
# A task processes one block of rows while it receives the next.
_BLOCK_ROWS = 1 << 14
_UPDATES_PER_CHECKPOINT = 8

TreesByModel = Mapping[int, Tree]
PendingTrees = Mapping[int, Sequence[CompactTree]]


class Shards:
    """The training rows and their per-model margins, stored as two co-partitioned RDDs.

    The bins are checkpointed once and never change. Margins are updated every few trees and
    checkpointed periodically, so losing an executor only recomputes a few updates of its shards.
    """

    def __init__(
        self,
        training_df: DataFrame,
        rows: int,
        layout: BinLayout,
        cuts: Sequence[list[float] | None],
        base_margins: Sequence[float],
        limits: TaskLimits,
    ):
        """``training_df`` needs columns ``label``, ``ticket`` (random), ``copies``, ``values``."""
        num_cores = training_df.sparkSession.sparkContext.defaultParallelism
        self.is_small = rows <= limits.small_table_rows
        self._layout = layout
        self._ranges = limits.feature_ranges(layout)
        self._cores = num_cores
        num_keys = len(base_margins) * (int(self._ranges[-1]) + 1)
        self._mergers = max(
            min(num_keys, num_cores), math.ceil(num_keys / _RANGES_PER_TASK)
        )

        bin_type = layout.bin_type
        shards = limits.shards(
            rows, len(cuts) * bin_type.itemsize + 8 * len(base_margins) + 9, num_cores
        )
        self._bins = build_binned_shards(training_df, cuts, bin_type, shards)
        self._shards = self._bins.getNumPartitions()
        self._max_collected_cells = limits.max_collected_bytes // _SERIALIZED_CELL_BYTES
        self._margins = _persist_uncompressed(
            self._bins.mapPartitions(partial(_init_margins, base_margins), True)
        )
        self._records = self._margins.union(self._bins)
        self._pending: dict[int, list[CompactTree]] = {}
        self._updates = 0
        self._trees_per_update = partial(limits.trees_per_update, rows, num_cores)
        self._histograms: RDD | None = None
        self._collected: list[dict] = []
        self._superseded: list[RDD] = []
        task_funcs = (
            _build_shard_histograms,
            _find_split_candidates,
            _group_rows_by_branch,
            _grow_branch,
            _update_margins,
        )
        classes = (BinLayout, CompactTree, TreeRouter, BoostingParams, Split, Tree)
        self._task = Prepackaged(training_df.sparkSession, *task_funcs, *classes)

    def grow_level(self, trees: TreesByModel) -> dict[int, Tree]:
        """Split the open nodes of the trees, which must all be at the same level."""
        build_histograms = self._task(
            _build_shard_histograms, self._layout, self._ranges, trees, self._pending
        )
        sums = self._records.mapPartitions(build_histograms)
        # Merge where the previous level was merged (driver or executors) to reuse its histograms.
        if (
            not self._histograms
            and self._most_cells(trees) <= self._max_collected_cells
        ):
            records = chain(self._collected, enumerate(self._collect(sums)))
            self._collected = list(
                _find_split_candidates(self._layout, self._ranges, trees, records)
            )
            candidates = map(itemgetter("offer"), self._collected)
        else:
            candidates = self._offers_of_mergers(sums, trees)

        candidates_by_model = defaultdict(list)
        for model, totals, splits in candidates:
            candidates_by_model[model].append(
                (totals, [split and Split(*split) for split in splits])
            )
        return {
            model: _apply_best_splits(trees[model], candidates_by_model[model])
            for model in trees
        }

    def grow_branches(
        self, trees: TreesByModel, following: TreesByModel
    ) -> tuple[dict[int, Tree], ...]:
        """Finish trees whose root split is known, and split the roots of the ``following`` trees.

        The rows of each root branch are shuffled to a single task. It grows the branch, then uses
        the rows' updated margins to build their histogram for the next tree's root.
        """
        layout = self._layout
        num_tasks = min(2 * len(trees), self._cores)
        group_by_branch = self._task(
            _group_rows_by_branch, layout, trees, self._pending
        )
        branch_rows = self._records.mapPartitions(group_by_branch)
        grow = self._task(_grow_branch, layout, trees, following)
        branches = _partition_by_task(branch_rows, num_tasks).mapPartitions(grow)
        finished_trees, root_sums = {
            model: replace(tree, open=()) for model, tree in trees.items()
        }, []
        for model, _, totals, splits, root_histograms in sorted(
            self._collect(branches), key=itemgetter(0, 1)
        ):
            tree, splits = finished_trees[model], {
                node: Split(*split) for node, split in splits.items()
            }
            finished_trees[model] = replace(
                tree, totals=tree.totals | totals, splits=tree.splits | splits
            )
            root_sums += [(model, sums) for sums in root_histograms]
        next_trees = {
            model: (tree := following[model]).with_level(
                *tree.decide(sums, layout, tree.columns)
            )
            for model, sums in _merge_histograms(root_sums).items()
        }
        return finished_trees, next_trees

    def add(self, finished_trees: TreesByModel) -> None:
        """Include a round's trees in all later passes. Omitted models are treated as complete."""
        self._pending = {
            model: [*self._pending.get(model, ()), tree.outline()]
            for model, tree in finished_trees.items()
        }
        if self._histograms:
            self._superseded.append(self._histograms)
            self._histograms = None
        self._collected = []
        update_interval = self._trees_per_update(len(finished_trees))
        if any(
            len(pending_trees) >= update_interval
            for pending_trees in self._pending.values()
        ):
            self._superseded.append(self._margins)
            update = self._task(_update_margins, self._layout, self._pending)
            self._margins = _persist_uncompressed(
                self._records.mapPartitions(update, True)
            )
            self._records, self._pending = self._margins.union(self._bins), {}
            self._updates += 1
            if self._updates % _UPDATES_PER_CHECKPOINT == 0:
                self._margins.checkpoint()

    def release(self) -> None:
        """Unpersist all cached RDDs and release the packaged task code."""
        for rdd in filter(
            None, [self._bins, self._margins, self._histograms, *self._superseded]
        ):
            rdd.unpersist()
        self._task.release()

    def _most_cells(self, trees: TreesByModel) -> int:
        """Return the maximum histogram cell count across all shards at the trees' widest level."""
        return self._shards * sum(
            2 ** max(tree.settings.max_depth - 2, 0)
            * int(self._layout.sizes[tree.columns].sum())
            for tree in trees.values()
        )

    def _offers_of_mergers(self, sums: RDD, trees: TreesByModel) -> list[tuple]:
        num_groups = self._shards
        while (num_groups := math.ceil(num_groups / MERGE_FAN_IN)) > 1:
            sums = _shuffle_histograms(sums, self._mergers, num_groups).mapPartitions(
                _partial_merge_histograms
            )
        sums = _shuffle_histograms(sums, self._mergers, 1)
        if self._histograms:
            sums = sums.union(self._histograms)
            self._superseded.append(self._histograms)
        find_candidates = self._task(
            _find_split_candidates, self._layout, self._ranges, trees
        )
        self._histograms = _persist_uncompressed(
            sums.mapPartitions(find_candidates, True)
        )
        return self._collect(self._histograms.map(itemgetter("offer")))

    def _collect(self, rdd: RDD) -> list:
        collected = rdd.collect()
        while self._superseded:
            self._superseded.pop().unpersist()
        return collected


def build_binned_shards(
    training_df: DataFrame, cuts: Sequence, bin_type: np.dtype, shards: int
) -> RDD:
    """Build cached, checkpointed blocks of bins, labels, sampling keys and duplicate counts."""
    shared_dir(training_df.sparkSession)
    blocks_df = training_df.mapInArrow(
        partial(_bin_batches, cuts, bin_type, shards), "shard int, parts array<binary>"
    )
    assemble = partial(_assemble_shard, len(cuts), bin_type)
    bins = _persist_uncompressed(
        _partition_by_task(blocks_df.rdd.map(tuple), shards).mapPartitions(
            assemble, True
        )
    )
    bins.checkpoint()
    bins.count()
    return bins


def assign_bins(rows: pa.Array, cuts: Sequence, bin_type: np.dtype) -> np.ndarray:
    """Return the bin index of every feature value in each row."""
    values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    bins = np.empty(values.shape, bin_type)
    for feature, (column, bin_edges) in enumerate(zip(values.T, cuts, strict=True)):
        indices = (
            column
            if bin_edges is None
            else np.searchsorted(bin_edges, column, side="right")
        )
        bins[:, feature] = np.where(np.isnan(column), 0, indices + 1)
    return bins


def _persist_uncompressed(rdd: RDD) -> RDD:
    """Persist without compression. PySpark's usual storage levels decompress on every read."""
    return rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _partition_by_task(keyed_rdd: RDD, num_tasks: int) -> RDD:
    """Partition records by their integer key modulo ``num_tasks``."""
    return keyed_rdd.partitionBy(num_tasks, int)


def _shuffle_histograms(sums: RDD, num_reducers: int, num_groups: int) -> RDD:
    """Shuffle histograms by model and feature range within each group of reducers."""
    num_partitions = sums.getNumPartitions()

    def assign_reducers(partition_id: int, records: Iterable[tuple]) -> Iterator[tuple]:
        group = partition_id * num_groups // num_partitions
        return (
            (group * num_reducers + key % num_reducers, (key, cells))
            for key, cells in records
        )

    return _partition_by_task(
        sums.mapPartitionsWithIndex(assign_reducers), num_reducers * num_groups
    )


def _apply_best_splits(tree: Tree, candidates: list[tuple]) -> Tree:
    """Apply each node's best split across feature ranges. Ties go to the lowest feature index."""
    splits_by_node = zip(*(splits for _, splits in candidates), strict=True)
    best_splits = [
        max(
            filter(None, splits),
            key=lambda split: (split.gain, -split.feature),
            default=None,
        )
        for splits in splits_by_node
    ]
    return tree.with_level(candidates[0][0], best_splits)


def _bin_batches(
    cuts: Sequence, bin_type: np.dtype, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin the rows and assign them to shards round-robin, in blocks of a few hundred."""
    for batch in batches:
        bins = assign_bins(batch["values"], cuts, bin_type)
        labels, sampling_keys = np.asarray(batch["label"]).astype(np.uint8), np.asarray(
            batch["ticket"]
        )
        fields = bins, labels, sampling_keys, np.asarray(batch["copies"])
        blocks = np.array_split(np.arange(len(batch)), max(len(batch) // 256, 2))
        shard_ids = [
            (int(sampling_keys[0]) + idx) % shards for idx in range(len(blocks))
        ]
        buffers = [[array[rows].tobytes() for array in fields] for rows in blocks]
        yield pa.record_batch(
            {"shard": pa.array(shard_ids, pa.int32()), "parts": buffers}
        )


def _assemble_shard(
    features: int, bin_type: np.dtype, blocks: Iterable[tuple]
) -> Iterator[tuple]:
    block_buffers = [buffers for _, buffers in blocks]
    bins, labels, sampling_keys, counts = (
        np.frombuffer(b"".join(map(itemgetter(field_idx), block_buffers)), dtype)
        for field_idx, dtype in enumerate((bin_type, np.uint8, np.uint64, np.int64))
    )
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    fields = bins.reshape(-1, features), labels, sampling_keys, counts
    chunks = (
        np.array_split(array, max(round(len(labels) / _BLOCK_ROWS), 1))
        for array in fields
    )
    return (
        (block_bins.T.copy(), *other_fields)
        for block_bins, *other_fields in zip(*chunks, strict=True)
    )


def _init_margins(margins: Sequence[float], blocks: Iterable[tuple]) -> Iterator[dict]:
    num_rows = sum(len(labels) for _, labels, *_ in blocks)
    yield {model: np.full(num_rows, margin) for model, margin in enumerate(margins)}


def _iter_current_rows(
    layout: BinLayout, models: Collection[int], pending: PendingTrees, records: Iterable
) -> Iterator[tuple[int, Iterator[BinnedRows]]]:
    """Pair each model with a shard's row blocks. ``records`` holds the margins, then the blocks."""
    records = iter(records)
    cached_margins = next(records)
    blocks = records if len(models) == 1 else list(records)

    def iter_model_blocks(model: int) -> Iterator[BinnedRows]:
        routers = [tree.router(layout) for tree in pending.get(model, ())]
        offset = 0
        for bins, *other_fields in blocks:
            margins = cached_margins[model][offset : (offset := offset + bins.shape[1])]
            yield BinnedRows(
                bins,
                *other_fields,
                sum((router.leaf_values(bins) for router in routers), margins),
            )

    return ((model, iter_model_blocks(model)) for model in models)


def _concat_blocks(blocks: Iterable[Sequence[np.ndarray]]) -> BinnedRows:
    return BinnedRows(
        *(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks, strict=True))
    )


def _update_margins(
    layout: BinLayout, pending: PendingTrees, records: Iterable
) -> Iterator[dict]:
    model_blocks = _iter_current_rows(layout, pending, pending, records)
    yield {
        model: np.concatenate([rows.margins for rows in blocks])
        for model, blocks in model_blocks
    }


def _encode_sparse(sums: np.ndarray) -> tuple:
    """Losslessly encode histograms as a shape, a bitmap of non-empty cells and quantized values.

    Nearly all values fit into 32 bits. Those that overflow are appended with their indices.
    """
    is_filled = sums.imag > 0
    quantized = (sums[is_filled].view(float) / QUANTIZATION_STEP).astype(np.int64)
    int32_values = quantized.astype(np.int32)
    overflow_indices = np.flatnonzero(int32_values != quantized)
    return (
        sums.shape,
        np.packbits(is_filled),
        int32_values,
        overflow_indices,
        quantized[overflow_indices],
    )


def _merge_histograms(records: Iterable[tuple]) -> dict[int, np.ndarray]:
    """Decode histograms encoded by :func:`_encode_sparse` and sum them by key."""
    merged = {}
    for key, (
        shape,
        bitmap,
        int32_values,
        overflow_indices,
        overflow_values,
    ) in records:
        if key not in merged:
            merged[key] = np.zeros(shape, complex)
        cells = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        values = int32_values * QUANTIZATION_STEP
        values[overflow_indices] = overflow_values * QUANTIZATION_STEP
        np.add.at(merged[key].ravel(), cells, values.view(complex))
    return merged


def _build_shard_histograms(
    layout: BinLayout,
    ranges: np.ndarray,
    trees: TreesByModel,
    pending: PendingTrees,
    records: Iterable[tuple],
) -> Iterator[tuple]:
    """Yield a shard's histograms, keyed by an integer that encodes the model and feature range."""
    for model, blocks in _iter_current_rows(layout, trees, pending, records):
        tree = trees[model]
        range_ids, range_starts = np.unique(ranges[tree.columns], return_index=True)
        boundaries = np.cumsum(layout.sizes[tree.columns])[range_starts[1:] - 1]
        histograms = np.split(tree.histograms(blocks, layout), boundaries, axis=1)
        keys = model * (ranges[-1] + 1) + range_ids
        yield from zip(keys.tolist(), map(_encode_sparse, histograms), strict=True)


def _partial_merge_histograms(records: Iterable[tuple]) -> Iterator[tuple]:
    return (
        (key, _encode_sparse(sums))
        for key, sums in _merge_histograms(map(itemgetter(1), records)).items()
    )


def _find_split_candidates(
    layout: BinLayout, ranges: np.ndarray, trees: TreesByModel, records: Iterable
) -> Iterator[dict]:
    """Merge histograms and find splits. ``records`` also holds the previous level's output."""
    parent_histograms = {}

    def iter_new_histograms() -> Iterator[tuple]:
        for record in records:
            if isinstance(record, dict):
                parent_histograms[record["key"]] = record["histograms"]
            else:
                yield record[1]

    for key, sums in _merge_histograms(iter_new_histograms()).items():
        model, range_id = divmod(key, int(ranges[-1]) + 1)
        tree = trees[model]
        histograms = tree.open_histograms(sums, parent_histograms.get(key))
        columns = tree.columns[ranges[tree.columns] == range_id]
        totals, splits = tree.decide(histograms, layout, columns)
        candidates = model, totals, [split and tuple(split) for split in splits]
        yield {"key": key, "histograms": histograms, "offer": candidates}


def _group_rows_by_branch(
    layout: BinLayout, trees: TreesByModel, pending: PendingTrees, records: Iterable
) -> Iterator[tuple]:
    for tree_idx, (model, blocks) in enumerate(
        _iter_current_rows(layout, trees, pending, records)
    ):
        tree, rows = trees[model], _concat_blocks(blocks)
        row_nodes = np.array(list(tree.totals)).take(
            tree.outline().router(layout).places(rows.bins)
        )
        leaves = sorted(
            tree.totals.keys() - tree.splits.keys(), key=lambda n: tree.totals[n].imag
        )
        # Balance load: each task gets the larger branch of one tree and the smaller of the next.
        for task_id, node in enumerate(leaves, start=tree_idx):
            row_indices = np.flatnonzero(row_nodes == node)
            yield task_id, (
                model,
                node,
                [array.take(row_indices, axis=-1) for array in rows],
            )


def _grow_branch(
    layout: BinLayout,
    trees: TreesByModel,
    following: TreesByModel,
    records: Iterable[tuple],
) -> Iterator[tuple]:
    blocks_by_branch = defaultdict(list)
    for _, (model, node, fields) in records:
        blocks_by_branch[model, node].append(fields)
    for (model, node), blocks in blocks_by_branch.items():
        rows = _concat_blocks(blocks)
        tree = replace(
            trees[model], open=(node,) if node in trees[model].open else (), parents=()
        )
        histograms, root_histograms = None, ()
        while tree.open:
            histograms = tree.open_histograms(
                tree.histograms([rows], layout), histograms
            )
            tree = tree.with_level(*tree.decide(histograms, layout, tree.columns))
        if next_tree := following.get(model):
            margin_deltas = tree.outline().router(layout).leaf_values(rows.bins)
            root_histograms = [
                next_tree.histograms(
                    [rows._replace(margins=rows.margins + margin_deltas)], layout
                )
            ]
        splits = {node_id: tuple(split) for node_id, split in tree.splits.items()}
        yield model, node, tree.totals, splits, list(
            map(_encode_sparse, root_histograms)
        )
