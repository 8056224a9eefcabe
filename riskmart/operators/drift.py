"""Population stability index (PSI) of each feature's weekly distribution against a baseline.

Numeric features are binned by the baseline's exact deciles, strings and booleans by their common
values. Counts are aggregated map-side, so a very common value costs one row per task and week.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.expressions import (
    aggregate,
    array_of,
    constant_array,
    quote_identifier,
)
from riskmart.functions.numbers import double_literal, finite_or_null
from riskmart.operators.categories import RARE_COUNT_THRESHOLD
from riskmart.operators.ordering import with_running_sums
from riskmart.schema import NUMERIC, WEEK, column_class
from riskmart.session import pin

NUM_BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite.
MIN_BIN_SHARE = 0.0001

_BIN_KEY = ["feature", "bin_no", "category"]
_MISSING_BIN = -1


def weekly_psi(
    cases: DataFrame, features: Sequence[str], baseline_weeks: int
) -> DataFrame:
    """Compute ``cases``, ``missing_cases`` and ``psi`` per feature and week after the baseline.

    Weeks before ``baseline_weeks`` form the baseline; if it is empty, ``psi`` is null. Cases with a
    null week are excluded. ``cases`` is scanned three times, each for a subset of columns, so
    materialize it first.
    """
    numeric_cols = [
        name
        for name in features
        if column_class(cases.schema[name].dataType) == NUMERIC
    ]
    categorical_cols = [name for name in features if name not in numeric_cols]
    # Collapse the baseline into a single period, marked by a null week.
    dated = cases.filter(F.col(WEEK).isNotNull())
    periods = dated.withColumn(WEEK, F.when(F.col(WEEK) >= baseline_weeks, F.col(WEEK)))
    counts = pin(
        _count_numeric_bins(periods, numeric_cols).unionByName(
            _count_categorical_bins(periods, categorical_cols)
        )
    )
    totals = aggregate(counts, ["feature", WEEK], "sum(n) AS cases")

    def compute_bin_shares(condition: str, join_keys: list[str]) -> DataFrame:
        period_totals = totals.filter(condition).select(*join_keys, "cases")
        share = f"greatest(n / cases, {double_literal(MIN_BIN_SHARE)}) AS share"
        return (
            counts.filter(condition)
            .join(period_totals, join_keys)
            .selectExpr("*", share)
        )

    def build_psi_term(share: str) -> str:
        baseline_share = f"coalesce(base, {double_literal(MIN_BIN_SHARE)})"
        return f"({share} - {baseline_share}) * ln({share} / {baseline_share})"

    # Compute the PSI as if all bins were empty, then correct it for each week's populated bins.
    baseline = compute_bin_shares(f"{WEEK} IS NULL", ["feature"]).selectExpr(
        *_BIN_KEY, "share AS base"
    )
    empty_week_psi = aggregate(
        baseline,
        ["feature"],
        f"sum({build_psi_term(double_literal(MIN_BIN_SHARE))}) AS if_empty",
    )
    weekly_stats = aggregate(
        compute_bin_shares(f"{WEEK} IS NOT NULL", ["feature", WEEK]).join(
            baseline, _BIN_KEY, "left"
        ),
        ["feature", WEEK, "cases"],
        f"sum(if(bin_no = {_MISSING_BIN}, n, 0)) AS missing_cases",
        f"sum({build_psi_term('share')} - {build_psi_term(double_literal(MIN_BIN_SHARE))}) AS correction",
    )
    return weekly_stats.join(empty_week_psi, "feature", "left").selectExpr(
        "feature", WEEK, "cases", "missing_cases", "abs(if_empty + correction) AS psi"
    )


def _count_numeric_bins(periods: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count cases per week and bin. The bin is the number of deciles below the float32 value."""
    values = array_of(
        f"double({finite_or_null(f'float({quote_identifier(name)})')})"
        for name in columns
    )
    unpivoted = periods.selectExpr(
        WEEK, f"posexplode({values}::ARRAY<DOUBLE>) AS (position, value)"
    )
    baseline = unpivoted.filter(f"{WEEK} IS NULL AND value IS NOT NULL")
    bin_edges = constant_array(_deciles(baseline, len(columns)), "double")
    exceeds_edge_exprs = (
        f"if(cuts[position * {NUM_BINS - 1} + {k}] < value, 1, 0)"
        for k in range(NUM_BINS - 1)
    )
    bin_no = F.expr(
        f"if(value IS NULL, {_MISSING_BIN}, {' + '.join(exceeds_edge_exprs)}) AS bin_no"
    )
    counts = aggregate(
        unpivoted.withColumn("cuts", bin_edges),
        ["position", WEEK, bin_no],
        "count(*) AS n",
    )
    feature = constant_array(columns, "string")[F.col("position")]
    return counts.withColumns({"feature": feature, "category": F.lit("")}).drop(
        "position"
    )


def _deciles(unpivoted: DataFrame, num_columns: int) -> list[float | None]:
    """Return a flat list of nine bin edges per column, all ``None`` for a column with no values."""
    counts = aggregate(unpivoted, ["position", "value"], "count(*) AS n")
    # Half-open index range of the bin edges whose ranks fall within this value's rows.
    start_expr, stop_expr = (
        f"({rank}) * {NUM_BINS} DIV total_n" for rank in ("running_n - n", "running_n")
    )
    edges_df = (
        with_running_sums(counts, ["position"], "value", ["n"])
        .filter(f"{start_expr} < {stop_expr}")
        .selectExpr(
            "position", "value", start_expr, f"least({stop_expr}, {NUM_BINS - 1})"
        )
    )
    bin_edges = [[None] * (NUM_BINS - 1) for _ in range(num_columns)]
    for position, value, start, stop in edges_df.collect():
        bin_edges[position][start:stop] = [value] * (stop - start)
    return [edge for column_edges in bin_edges for edge in column_edges]


def _count_categorical_bins(periods: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count cases per week and bin: one bin per common baseline value, plus other and missing."""
    values = F.expr(
        f"{array_of(f'string({quote_identifier(name)})' for name in columns)}::ARRAY<STRING>"
    )
    unpivot_expr = F.inline(F.arrays_zip(constant_array(columns, "string"), values))
    category_key = ["feature", "category"]
    counts = pin(
        aggregate(
            periods.select(WEEK, unpivot_expr.alias(*category_key)),
            [*category_key, WEEK],
            "count(*) n",
        )
    )
    common = counts.filter(
        f"{WEEK} IS NULL AND n >= {RARE_COUNT_THRESHOLD}"
    ).selectExpr(*category_key, "1 AS own")
    binned = counts.join(common, category_key, "left").selectExpr(
        "feature",
        WEEK,
        f"if(category IS NULL, {_MISSING_BIN}, coalesce(own, 0)) AS bin_no",
        "nvl2(own, category, '') AS category",
        "n",
    )
    return aggregate(binned, [*_BIN_KEY, WEEK], "sum(n) AS n")
