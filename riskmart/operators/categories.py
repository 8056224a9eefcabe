"""Dictionary encoding for categorical columns.

A dictionary is a DataFrame of ``feature``, ``category``, ``code`` and ``row_count``. A column's
cardinality can be as high as the number of cases, so a dictionary is never collected and is
broadcast only after a size check. Strings are compared exactly and sorted by Unicode code point.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.functions.expressions import (
    aggregate,
    all_except,
    constant_array,
    quote_identifier,
)
from riskmart.operators.ordering import with_row_numbers, with_running_sums
from riskmart.schema import KEY
from riskmart.session import pin

MISSING_TOKEN = "__MISSING__"
RARE_COUNT_THRESHOLD = 50
MAX_BROADCAST_BYTES = 32 << 20

_ENTRY_OVERHEAD_BYTES = 96
# Number of salt buckets for a category that appears in every row.
_MAX_SALT_BUCKETS = 4096

_DICTIONARY_KEY = ["feature", "category"]


def value_counts(df: DataFrame, category_exprs: Mapping[str, Column]) -> DataFrame:
    """Count rows per feature and category, including null, for all columns in one pass."""
    return aggregate(
        df.select(_cells(category_exprs)), _DICTIONARY_KEY, "count(*) AS row_count"
    )


def as_text(name: str, null_as: str | None = None) -> Column:
    """Cast a column to string, optionally replacing nulls with ``null_as``."""
    text = F.expr(f"string({quote_identifier(name)})")
    return text if null_as is None else F.coalesce(text, F.lit(null_as))


def ordinal_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's sorted categories from 0, treating null as the category '__MISSING__'."""
    counts = value_counts(df, {name: as_text(name, MISSING_TOKEN) for name in columns})
    return with_row_numbers(counts, ["feature"], "category", "code").select(
        *_DICTIONARY_KEY, "code", "row_count"
    )


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per category after mode imputation, adding ``is_mode`` and ``is_rare`` flags."""
    counts = pin(value_counts(df, {name: as_text(name) for name in columns}))
    column_stats = aggregate(
        counts,
        ["feature"],
        "min_by(category, (-row_count, category)) FILTER (WHERE category IS NOT NULL) AS commonest",
        "sum(if(category IS NULL, row_count, 0)) AS null_rows",
    )
    # The broadcast side has one row per column.
    return (
        counts.filter("category IS NOT NULL")
        .join(F.broadcast(column_stats), "feature")
        .selectExpr(
            *_DICTIONARY_KEY,
            "row_count + if(category = commonest, null_rows, 0) AS row_count",
            "category = commonest AS is_mode",
        )
        .selectExpr("*", f"row_count < {RARE_COUNT_THRESHOLD} AS is_rare")
    )


def one_hot_codes(frequency_table: DataFrame) -> DataFrame:
    """Index each column's common categories in sorted order; rare ones share the next code."""
    flagged = frequency_table.selectExpr("*", "int(NOT is_rare) AS common")
    return with_running_sums(flagged, ["feature"], "category", ["common"]).selectExpr(
        *frequency_table.columns,
        "int(if(is_rare, total_common, running_common - 1)) AS code",
    )


def common_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's sorted categories from 0, excluding nulls and rare categories."""
    counts = value_counts(df, {name: as_text(name) for name in columns})
    common = counts.filter(
        f"category IS NOT NULL AND row_count >= {RARE_COUNT_THRESHOLD}"
    )
    return with_row_numbers(common, ["feature"], "category", "code").select(
        *_DICTIONARY_KEY, "code", "row_count"
    )


def look_up_codes(
    cases: DataFrame,
    dictionary: DataFrame,
    category_exprs: Mapping[str, Column],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``<feature>_code`` for each of ``category_exprs``; unknown categories get null."""
    if not category_exprs:
        return cases
    size_df = dictionary.selectExpr(
        f"sum(octet_length(category) + {_ENTRY_OVERHEAD_BYTES}L)"
    )
    if (size_df.first()[0] or 0) > max_broadcast_bytes:
        return cases.join(
            _salted_join_codes(cases, dictionary, category_exprs), KEY, "left"
        )
    return _broadcast_join_codes(cases, dictionary, category_exprs)


def _cells(category_exprs: Mapping[str, Column]) -> Column:
    values = F.array(*category_exprs.values()).cast("array<string>")
    return F.inline(
        F.arrays_zip(constant_array(category_exprs, "string"), values)
    ).alias(*_DICTIONARY_KEY)


def _broadcast_join_codes(
    cases: DataFrame, dictionary: DataFrame, category_exprs: Mapping[str, Column]
) -> DataFrame:
    """Join once per column, reusing one broadcast and packing passthrough columns in a struct."""
    entries = dictionary.selectExpr("struct(feature, category)", "code")
    join_keys = {
        f"wanted_{index}": F.struct(
            F.lit(name).alias("feature"), expr.alias("category")
        )
        for index, (name, expr) in enumerate(category_exprs.items())
    }
    top_level_cols = [*category_exprs, *join_keys]
    joined = cases.withColumns(join_keys).selectExpr(
        f"struct({all_except(top_level_cols)}) AS others",
        *map(quote_identifier, top_level_cols),
    )
    code_cols = [f"{name}_code" for name in category_exprs]
    for join_key, code_col in zip(join_keys, code_cols, strict=True):
        joined = joined.join(
            F.broadcast(entries.toDF(join_key, code_col)), join_key, "left"
        )
    return joined.selectExpr("others.*", "*").selectExpr(
        *map(quote_identifier, [*cases.columns, *code_cols])
    )


def _salted_join_codes(
    cases: DataFrame, dictionary: DataFrame, category_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row of codes per case, using a single salted join for all columns.

    Each hot category, whether or not it is in the dictionary, gets salt buckets in proportion to
    its row count. A column has fewer than 4096 hot categories and each is identified by a hash,
    which bounds the size of their broadcast.
    """
    entry_hash = F.xxhash64(*_DICTIONARY_KEY).alias("entry_hash")
    unpivoted = cases.select(KEY, _cells(category_exprs)).filter("category IS NOT NULL")
    rows_per_bucket = max(cases.count() // _MAX_SALT_BUCKETS, 1)
    bucket_counts = aggregate(
        unpivoted, [entry_hash], f"ceil(count(*) / {rows_per_bucket}) AS spread"
    )
    hot_keys = pin(bucket_counts.filter("spread > 1"))

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.select("*", entry_hash).join(
            F.broadcast(hot_keys), "entry_hash", "left"
        )

    num_buckets = F.coalesce("spread", F.lit(1))
    salted = with_bucket_count(unpivoted).select(
        KEY, *_DICTIONARY_KEY, F.pmod(F.xxhash64(KEY), num_buckets).alias("salt")
    )
    replicated_dictionary = with_bucket_count(dictionary).select(
        *_DICTIONARY_KEY,
        "code",
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("salt"),
    )
    code_exprs = (
        F.max(F.when(F.col("feature") == name, F.col("code"))).alias(f"{name}_code")
        for name in category_exprs
    )
    return (
        salted.join(replicated_dictionary, [*_DICTIONARY_KEY, "salt"])
        .groupBy(KEY)
        .agg(*code_exprs)
    )
