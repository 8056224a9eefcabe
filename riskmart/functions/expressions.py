"""Helpers for building expressions as SQL strings.

Each ``Column`` operator makes about a dozen JVM calls, which adds up to seconds for a table with
hundreds of features. A SQL string sends the whole expression to the JVM at once.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_of(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def all_except(names: Iterable[str]) -> str:
    """Build a star expression that excludes the given columns."""
    excluded = ", ".join(map(quote_identifier, names))
    return f"* EXCEPT ({excluded})" if excluded else "*"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a literal array column. Unlike raw SQL, it can safely hold arbitrary strings."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def aggregate(
    df: DataFrame, group_cols: Sequence[Column | str], *expressions: str
) -> DataFrame:
    """Run ``groupBy(...).agg(...)`` with SQL expression strings, analogous to ``selectExpr``."""
    return df.groupBy(*group_cols).agg(*map(F.expr, expressions))


def partial_aggregate(
    df: DataFrame, group_cols: Sequence[str], *expressions: str
) -> DataFrame:
    """Run :func:`aggregate` separately on up to ``_MERGE_GROUPS`` groups of partitions.

    The caller merges the partial results in a second aggregation, so no single task has to merge
    the sketches from every partition.
    """
    salted_df = df.selectExpr(
        "*", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
    )
    return aggregate(salted_df, [*group_cols, "merge_group"], *expressions)


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column names and order."""
    if not expressions:
        return df
    return df.selectExpr(
        *(
            f"{expressions.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )
