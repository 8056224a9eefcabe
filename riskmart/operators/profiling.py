"""Table profiling: null counts, key checks and sample rows."""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.functions.expressions import (
    aggregate,
    all_except,
    array_of,
    constant_array,
    partial_aggregate,
    quote_identifier,
)
from riskmart.functions.numbers import finite_or_null
from riskmart.operators.merging import join_case_tables
from riskmart.schema import (
    CHUNK,
    GROUP_NUMBERS,
    KEY,
    NUMERIC,
    TARGET,
    column_class,
    existing_columns,
)
from riskmart.session import pin, small_frame

MAX_NULL_SHARE = Fraction(95, 100)
TOP_NULL_COLUMNS = 30
SAMPLE_ROWS = 5

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Expected number of candidate rows per file from which the sample rows are selected.
_SAMPLE_CANDIDATES = 200

_DISTINCT_KEYS = {
    KEY: "distinct_cases",
    "num_group1": "distinct_group1",
    "num_group2": "distinct_group2",
}


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return feature, null_count, null_ratio and row_count per column and group, in one pass."""
    count_exprs = {
        name: f"count({quote_identifier(name)})"
        for name in df.columns
        if name not in by
    }
    return _nulls_per_column(df, by, count_exprs)


def sparse_columns(
    cases: DataFrame, static: DataFrame, max_null_share: Fraction = MAX_NULL_SHARE
) -> DataFrame:
    """Count nulls per column after joining cases to the static table, and flag sparse columns.

    ``dropped`` is true if the null ratio exceeds ``max_null_share``, except for the key and target.
    Static values are replaced with non-null flags before the join to keep it narrow.
    """
    static_cols = [name for name in static.columns if name not in (KEY, CHUNK)]
    non_null_flags = array_of(
        f"{quote_identifier(name)} IS NOT NULL" for name in static_cols
    )
    joined = join_case_tables(
        cases, static.selectExpr(KEY, f"{non_null_flags} AS has_value")
    )
    count_exprs = {name: f"count({quote_identifier(name)})" for name in cases.columns}
    count_exprs |= {
        name: f"count_if(has_value[{position}])"
        for position, name in enumerate(static_cols)
    }
    numerator, denominator = max_null_share.as_integer_ratio()
    return _nulls_per_column(joined, [], count_exprs).selectExpr(
        all_except(["row_count"]),
        f"null_count * {denominator} > row_count * {numerator} AND feature NOT IN {KEY, TARGET} AS dropped",
    )


def value_profile(df: DataFrame) -> DataFrame:
    """Return each column's class and null statistics, plus non-finite and zero counts if numeric.

    Rows are unpivoted during the scan, so one small aggregation handles any number of columns.
    """
    column_classes = {field.name: column_class(field.dataType) for field in df.schema}
    value_exprs = (
        (
            f"double({quote_identifier(name)})"
            if kind == NUMERIC
            else f"nvl2({quote_identifier(name)}, 1D, NULL)"
        )
        for name, kind in column_classes.items()
    )
    counts = aggregate(
        df.selectExpr(f"posexplode({array_of(value_exprs)}) AS (position, value)"),
        ["position"],
        "count(*) AS row_count",
        "count(value) AS filled",
        f"count({finite_or_null('value')}) AS usable",
        "count_if(value = 0) AS zeros",
    )
    rows = [
        (position, *column) for position, column in enumerate(column_classes.items())
    ]
    ddl = "position int, feature string, column_class string"
    column_metadata = small_frame(df.sparkSession, rows, ddl)
    is_numeric = f"column_class = '{NUMERIC}'"
    return column_metadata.join(counts, "position", "left").selectExpr(
        "feature",
        "column_class",
        "coalesce(row_count - filled, 0) AS null_count",
        "(row_count - filled) / row_count AS null_ratio",
        f"if({is_numeric}, coalesce(filled - usable, 0), NULL) AS nonfinite_count",
        f"if({is_numeric}, coalesce(zeros, 0), NULL) AS zero_count",
    )


def profile_labelled_table(df: DataFrame, emptiest: int | None = None) -> DataFrame:
    """Return the table's shape, class balance and null counts as (section, item, n, ratio) rows.

    If set, ``emptiest`` limits the null counts to that many columns with the most nulls.
    The table is scanned once: all statistics are derived from the per-class null counts.
    """
    per_class = pin(
        null_counts(df.selectExpr("*", f"{TARGET} AS target_class"), ["target_class"])
    )
    target_counts = per_class.filter(f"feature = '{TARGET}'")
    shape_expr = (
        f"map('rows', coalesce(sum(row_count), 0), 'columns', {len(df.columns)})"
    )
    shape = target_counts.selectExpr(f"explode({shape_expr}) AS (item, n)").selectExpr(
        "'shape' AS section", "item", "n", "double(NULL) AS ratio"
    )
    class_balance = target_counts.selectExpr(
        "'target' AS section",
        "string(target_class) AS item",
        "row_count AS n",
        "row_count / sum(row_count) OVER (PARTITION BY feature) AS ratio",
    )
    null_stats = aggregate(
        per_class.withColumnRenamed("feature", "item"),
        ["item"],
        "'missing' AS section",
        "sum(null_count) AS n",
        "sum(null_count) / sum(row_count) AS ratio",
    )
    if emptiest is not None:
        null_stats = null_stats.orderBy(F.desc("n"), "item").limit(emptiest)
    return shape.unionByName(class_balance).unionByName(null_stats)


def row_as_json(columns: Sequence[str]) -> str:
    """Return a SQL expression that serializes the columns as JSON, including null fields."""
    return f"to_json(struct({', '.join(map(quote_identifier, columns))}), map('ignoreNullFields', 'false'))"


def with_default_chunk(table: DataFrame) -> DataFrame:
    """Add a chunk column set to 0 if it is missing, treating the table as a single file."""
    return table if CHUNK in table.columns else table.withColumn(CHUNK, F.lit(0))


def file_profile(table: DataFrame, emptiest: int = TOP_NULL_COLUMNS) -> DataFrame:
    """Return each file's top columns by null count, with its shape, key counts and ``sample_rows``.

    Distinct keys, including null, are counted in a separate scan of the key columns, because one
    aggregation with several distinct counts would replicate every full row once per count. That
    scan also gives the row counts used to sample about 200 candidates per file in the one full scan.
    """
    chunked = with_default_chunk(table)
    columns = chunked.drop(CHUNK).columns
    key_cols = existing_columns(chunked, _DISTINCT_KEYS)
    distinct_values = chunked.groupingSets(
        [(CHUNK, name) for name in key_cols], CHUNK, *key_cols
    ).agg(
        *map(
            F.expr,
            ["count(*) AS n", *(f"grouping({k}) = 0 AS is_{k}" for k in key_cols)],
        )
    )
    key_count_exprs = (
        (
            f"count_if(is_{name}) AS {alias}"
            if name in key_cols
            else f"bigint(NULL) AS {alias}"
        )
        for name, alias in _DISTINCT_KEYS.items()
    )
    shape_fields = (
        f"sum(n) FILTER (WHERE is_{KEY}) AS row_count, {len(columns)} AS column_count"
    )
    file_stats_expr = f"struct({shape_fields}, {', '.join(key_count_exprs)}) AS _file"
    file_stats = aggregate(distinct_values, [CHUNK], file_stats_expr)

    # The broadcast side has one row per file. Grouping by the sampled row's JSON keeps the
    # count a plain hash aggregate.
    sample_expr = f"if(rand(0) * _file.row_count < {_SAMPLE_CANDIDATES}, {row_as_json(columns)}, NULL)"
    partial_counts = aggregate(
        chunked.join(F.broadcast(file_stats), CHUNK).selectExpr(
            "*", f"{sample_expr} AS _line"
        ),
        [CHUNK, "_file", "_line"],
        f"{array_of(f'count({quote_identifier(name)})' for name in columns)} AS counts",
    )
    file_counts = aggregate(
        partial_counts,
        [CHUNK, "_file"],
        f"{array_of(f'sum(counts[{position}])' for position in range(len(columns)))} AS counts",
        f"slice(sort_array(collect_list(_line)), 1, {SAMPLE_ROWS}) AS sample_rows",
    )
    ranked = file_counts.select("*", _unpivot_counts(columns)).selectExpr(
        CHUNK,
        "feature",
        f"row_number() OVER (PARTITION BY {CHUNK} ORDER BY filled, feature) AS null_rank",
        "_file.row_count - filled AS null_count",
        "(_file.row_count - filled) / _file.row_count AS null_ratio",
        "_file.*",
        "sample_rows",
    )
    return ranked.filter(f"null_rank <= {emptiest}")


def key_audit(history: DataFrame) -> DataFrame:
    """Return one row of exact key statistics for a history table, across all chunks."""
    per_key = aggregate(
        with_default_chunk(history),
        [KEY, *existing_columns(history, GROUP_NUMBERS)],
        "count(*) AS row_count",
        f"min({CHUNK}) AS first_chunk",
        f"max({CHUNK}) AS last_chunk",
    )
    per_case = aggregate(
        per_key,
        [KEY],
        "sum(row_count) AS case_rows",
        "count(*) AS case_keys",
        "count_if(row_count > 1) AS repeated",
        "min(first_chunk) < max(last_chunk) AS is_split",
    )
    return per_case.selectExpr(
        "coalesce(sum(case_rows), 0) AS row_count",
        "count(*) AS distinct_cases",
        "coalesce(sum(case_keys), 0) AS distinct_keys",
        "coalesce(sum(repeated), 0) AS repeated_keys",
        "coalesce(max(case_rows), 0) AS max_rows_per_case",
        "count_if(is_split) AS split_cases",
    )


def key_estimates(history: DataFrame) -> DataFrame:
    """Return the exact row count and HyperLogLog estimates of distinct cases and keys as one row."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (1, null) from (null, 1).
    key_parts = [
        KEY,
        *(
            f"{name}, {name} IS NULL"
            for name in existing_columns(history, GROUP_NUMBERS)
        ),
    ]
    key_hash = f"xxhash64({', '.join(key_parts)})"
    partial_sketches = partial_aggregate(
        history,
        [],
        "count(*) AS row_count",
        f"hll_sketch_agg({KEY}, {_SKETCH_BITS}) AS cases",
        f"hll_sketch_agg({key_hash}, {_SKETCH_BITS}) AS keys",
    )
    return partial_sketches.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_sketch_estimate(hll_union_agg(cases)) AS approx_cases",
        "hll_sketch_estimate(hll_union_agg(keys)) AS approx_keys",
    )


def _unpivot_counts(names: Iterable[str]) -> Column:
    """Unpivot the ``counts`` array into ``feature`` and ``filled`` (the non-null count)."""
    counts_by_column = F.map_from_arrays(constant_array(names, "string"), "counts")
    return F.explode(counts_by_column).alias("feature", "filled")


def _nulls_per_column(
    df: DataFrame, by: Sequence[str], count_exprs: dict[str, str]
) -> DataFrame:
    """Compute null statistics, given a map from column name to its non-null count expression."""
    counts = aggregate(
        df, by, "count(*) AS row_count", f"{array_of(count_exprs.values())} AS counts"
    )
    return counts.select("*", _unpivot_counts(count_exprs)).selectExpr(
        *by,
        "feature",
        "row_count - filled AS null_count",
        "try_divide(row_count - filled, row_count) AS null_ratio",
        "row_count",
    )
