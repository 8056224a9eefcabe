"""Binning of numeric features. Bin edges are the candidate split points for trees."""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmart.functions.expressions import aggregate, array_of, quote_identifier
from riskmart.learning.encoding import FeatureKind, EncodingRule
from riskmart.learning.growth import BinLayout
from riskmart.operators.ordering import cumulative_window
from riskmart.schema import KEY, TARGET
from riskmart.session import ship_with_tasks

ship_with_tasks(__name__)

# Log-scale buckets, each 0.025% wide. A bucket is never split across bins.
_LOG_BUCKET_EXPR = "floor(sign(value) * log1p(abs(value) * 1e9) * 4096)"
_VALUE_COUNTS_SCHEMA = "position int, value double, copies bigint"
_BATCHES_PER_CHUNK = 4


def feature_values(rules: Sequence[EncodingRule]) -> str:
    """Build a SQL expression that assembles the encoded features into an array of doubles."""
    return array_of(f"double({quote_identifier(rule.name)})" for rule in rules)


def to_labelled_rows(train_df: DataFrame, rules: Sequence[EncodingRule]) -> DataFrame:
    """Select the ``label``, sampling hash (``ticket``), weight (``copies``) and feature ``values``."""
    return train_df.selectExpr(
        f"{TARGET} AS label",
        f"xxhash64('boosting', {KEY}) AS ticket",
        "1L AS copies",
        f"{feature_values(rules)} AS values",
    )


def fit_layout(
    train_df: DataFrame, rules: Sequence[EncodingRule], row_count: int, max_bins: int
) -> tuple[list[list[float] | None], BinLayout]:
    """Return each feature's bin edges (None for unordered features) and the resulting bin layout."""
    numeric_cols = [rule.name for rule in rules if rule.kind == FeatureKind.NUMBER]
    cuts = fit_cuts(train_df, numeric_cols, row_count, max_bins)
    layout = BinLayout(
        sizes=np.array(
            [1 + (len(cuts[r.name]) + 1 if r.name in cuts else r.size) for r in rules]
        ),
        is_category=np.array([rule.kind == FeatureKind.CATEGORY for rule in rules]),
        is_one_hot=np.array([rule.kind == FeatureKind.ONE_HOT for rule in rules]),
    )
    return [cuts.get(rule.name) for rule in rules], layout


def fit_cuts(
    train_df: DataFrame, columns: Sequence[str], row_count: int, max_bins: int
) -> dict[str, list[float]]:
    """Compute ascending bin edges for each column from exact counts over all rows.

    Bins are roughly equal-frequency. A frequent value's weight is capped at one bin, so a column
    that is mostly 0 uses its remaining bins for other values. Edges lie midway between two values.

    Values are counted in fixed, fine-grained buckets whose number doesn't grow with the row count.
    Unlike a quantile sketch, this produces the same edges regardless of partitioning.
    """
    if not columns:
        return {}
    cast_exprs = (
        f"double({quote_identifier(name)}) AS number_{i}"
        for i, name in enumerate(columns)
    )
    counts_df = train_df.selectExpr(*cast_exprs).mapInArrow(
        _count_values, _VALUE_COUNTS_SCHEMA
    )
    buckets_df = aggregate(
        counts_df.selectExpr("*", f"{_LOG_BUCKET_EXPR} AS step"),
        ["position", "step"],
        f"least(sum(copies), {max(row_count // max_bins, 1)}) AS weight",
        "min(value) AS lowest",
        "max(value) AS highest",
    )
    midrank_expr = f"sum(weight) {cumulative_window(['position'], 'step')} - weight / 2"
    quantile_expr = f"({midrank_expr}) / sum(weight) OVER (PARTITION BY position)"
    bins_df = aggregate(
        buckets_df.selectExpr("*", f"floor({quantile_expr} * {max_bins}) AS bin"),
        ["position", "bin"],
        "min(lowest) AS lowest",
        "max(highest) AS highest",
    )
    cuts = {name: [] for name in columns}
    for position, rows in groupby(
        sorted(bins_df.collect()), key=lambda row: row.position
    ):
        cuts[columns[position]] = [
            _midpoint(a.highest, b.lowest) for a, b in pairwise(rows)
        ]
    return cuts


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each column's value counts per chunk of batches, as most values repeat often."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        for position, column in enumerate(pa.Table.from_batches(chunk).columns):
            values, counts = np.unique(
                column.drop_null().to_numpy(), return_counts=True
            )
            positions = np.full(len(values), position, np.int32)
            yield pa.record_batch(
                {"position": positions, "value": values, "copies": counts}
            )


def _midpoint(lower: float, upper: float) -> float:
    mid = lower / 2 + upper / 2
    return mid if mid > lower else upper
