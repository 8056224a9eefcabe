"""Partitioning and task sizing for boosting. These settings do not affect the trained model."""

import math
from dataclasses import dataclass

import numpy as np

from riskmart.learning.growth import BinLayout

_MIN_SHARD_ROWS = 16_384
_MAX_TREES_PER_UPDATE = 6
# Above roughly this many rows per core, re-evaluating a tree costs more than persisting margins.
_UPDATE_ROW_THRESHOLD = 500_000


@dataclass(frozen=True)
class TaskLimits:
    """Limits on the workload of a single task.

    Attributes:
        max_shard_bytes: Approximate memory limit for a task's training rows.
        max_range_cells: Approximate maximum number of bins in a feature range merged by one task.
        max_collected_bytes: Approximate total size up to which all shards' histograms for a level
            are collected and merged on the driver, without a shuffle.
        small_table_rows: Row count up to which the rows are smaller than a level's histograms, so
            below the root the rows are shuffled instead.
    """

    max_shard_bytes: int = 128 << 20
    max_range_cells: int = 8192
    small_table_rows: int = 50_000
    max_collected_bytes: int = 64 << 20

    def shards(self, num_rows: int, row_bytes: int, num_cores: int) -> int:
        """Return the number of shards to partition the training rows into."""
        min_shards_for_memory = math.ceil(num_rows * row_bytes / self.max_shard_bytes)
        return max(
            min_shards_for_memory, min(num_cores, num_rows // _MIN_SHARD_ROWS), 2
        )

    def trees_per_update(self, num_rows: int, num_cores: int, num_models: int) -> int:
        """Return the rounds between margin updates. In between, every pass evaluates the new trees.

        Persisting margins has a fixed cost, while evaluation cost is quadratic in the interval.
        """
        if num_rows <= self.small_table_rows:
            return _MAX_TREES_PER_UPDATE
        num_trees = math.isqrt(
            _UPDATE_ROW_THRESHOLD * num_cores // max(num_rows * num_models, 1)
        )
        return min(max(num_trees, 1), _MAX_TREES_PER_UPDATE)

    def feature_ranges(self, layout: BinLayout) -> np.ndarray:
        """Group consecutive features into ranges and return each feature's range ID."""
        feature_offsets = np.cumsum(layout.sizes) - layout.sizes
        return np.unique_inverse(
            feature_offsets // self.max_range_cells
        ).inverse_indices
