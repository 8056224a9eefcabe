"""Aggregate a history table into one row of features per case.

Every statistic is a plain hash aggregate. Tasks partially aggregate their rows before the shuffle,
so even a heavily skewed case shuffles at most one row per task.

Duplicate rows are included and nulls are ignored. If all values are null, the sum is 0 and the
other statistics are null. NaN propagates to sums and means; max and min ignore it unless all
non-null values are NaN.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from riskmart.functions.expressions import aggregate
from riskmart.functions.numbers import max_skipping_nan, zero_if_null
from riskmart.schema import CHUNK, KEY


class Stat(Enum):
    """The aggregation applied to a case's rows to compute a feature."""

    COUNT = "count"
    MAX = "max"
    MIN = "min"
    SUM = "sum"
    MEAN = "mean"
    MEAN_OF_CHUNK_MEANS = "mean of chunk means"
    CHUNK_COUNT = "chunk count"


@dataclass(frozen=True)
class Feature:
    """An output column defined as a statistic of a measure column. Counts have no measure."""

    name: str
    stat: Stat
    measure: str | None = None


# SQL templates for chunk-independent statistics of a measure {x}, computed from the raw rows.
_RAW_AGG_EXPRS = {
    Stat.COUNT: "count(*)",
    Stat.MAX: max_skipping_nan("{x}"),
    Stat.MIN: "min({x})",
    Stat.SUM: zero_if_null("sum({x})"),
    Stat.MEAN: "avg({x})",
}

# SQL templates to compute and merge the partial aggregates {x}_<part> per case and chunk.
_PARTIAL_AGG_EXPRS = {
    "max": max_skipping_nan("{x}"),
    "min": "min({x})",
    "sum": "sum({x})",
    "count": "count({x})",
}
_MERGE_AGG_EXPRS = {**_PARTIAL_AGG_EXPRS, "count": "sum({x})"}

# The partial aggregates each statistic requires, and the SQL templates that finalize them.
_REQUIRED_PARTIALS = {
    Stat.MAX: ("max",),
    Stat.MIN: ("min",),
    Stat.SUM: ("sum",),
    Stat.MEAN: ("sum", "count"),
    Stat.MEAN_OF_CHUNK_MEANS: ("sum", "count"),
}
_FINAL_AGG_EXPRS = {
    Stat.COUNT: "sum(row_count)",
    Stat.MAX: max_skipping_nan("{x}_max"),
    Stat.MIN: "min({x}_min)",
    Stat.SUM: zero_if_null("sum({x}_sum)"),
    Stat.MEAN: "try_divide(sum({x}_sum), sum({x}_count))",
    Stat.MEAN_OF_CHUNK_MEANS: "avg(try_divide({x}_sum, {x}_count))",
    Stat.CHUNK_COUNT: "count(*)",
}


def get_measure_columns(features: Sequence[Feature]) -> list[str]:
    """Return the distinct measure columns used by the features."""
    return list(
        dict.fromkeys(feature.measure for feature in features if feature.measure)
    )


def roll_up(history: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Aggregate to one row per case, using one shuffle, or two if a feature depends on chunks."""
    if all(feature.stat in _RAW_AGG_EXPRS for feature in features):
        return _aggregate_measures(
            history, [KEY], *_build_feature_exprs(features, _RAW_AGG_EXPRS)
        )
    return finalize_partials(compute_chunk_partials(history, features), features)


def roll_up_per_chunk(history: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Aggregate to one row per case and chunk, computing each chunk's features independently."""
    templates = {
        **_RAW_AGG_EXPRS,
        Stat.MEAN_OF_CHUNK_MEANS: "avg({x})",
        Stat.CHUNK_COUNT: "1L",
    }
    return _aggregate_measures(
        history, [KEY, CHUNK], *_build_feature_exprs(features, templates)
    )


def compute_chunk_partials(
    history: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Compute partial aggregates per case and chunk, sufficient to derive the features."""
    agg_exprs = (
        f"{_PARTIAL_AGG_EXPRS[part].format(x=x)} AS {x}_{part}"
        for x, part in _parts(features)
    )
    return _aggregate_measures(
        history, [KEY, CHUNK], "count(*) AS row_count", *agg_exprs
    )


def combine_partials(partials: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Merge partials into one row per case and chunk, for chunks that arrive in several batches."""
    agg_exprs = (
        f"{_MERGE_AGG_EXPRS[part].format(x=f'{x}_{part}')} AS {x}_{part}"
        for x, part in _parts(features)
    )
    return _aggregate_measures(
        partials, [KEY, CHUNK], "sum(row_count) AS row_count", *agg_exprs
    )


def finalize_partials(partials: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Compute the final features per case. Expects one row of partials per case and chunk."""
    return _aggregate_measures(
        partials, [KEY], *_build_feature_exprs(features, _FINAL_AGG_EXPRS)
    )


def _aggregate_measures(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Aggregate using plain ``max`` for integers, which can't be NaN and may overflow if negated."""
    for name in (
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ):
        agg_exprs = [
            expr.replace(max_skipping_nan(name), f"max({name})") for expr in agg_exprs
        ]
    return aggregate(df, by, *agg_exprs)


def _build_feature_exprs(
    features: Sequence[Feature], templates: dict[Stat, str]
) -> list[str]:
    return [f"{templates[f.stat].format(x=f.measure)} AS {f.name}" for f in features]


def _parts(features: Sequence[Feature]) -> list[tuple[str, str]]:
    pairs = (
        (f.measure, part)
        for f in features
        for part in _REQUIRED_PARTIALS.get(f.stat, ())
    )
    return list(dict.fromkeys(pairs))
