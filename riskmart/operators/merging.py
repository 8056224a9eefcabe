"""Joins that assemble the mart, with one row per case.

All join inputs have at most one row per case, so no join can be skewed, and the whole chain runs on
a single hash partitioning by ``case_id``.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmart.functions.dates import iso_weekday, parse_iso_date
from riskmart.functions.expressions import (
    aggregate,
    all_except,
    array_of,
    quote_identifier,
    replace_columns,
)
from riskmart.functions.numbers import zero_if_null
from riskmart.operators.blocks import FeatureBlock
from riskmart.schema import CHUNK, KEY, TARGET, DataError, require_columns
from riskmart.session import pin

DECISION_DATE = "date_decision"
MAX_BROADCAST_CASES = 2_000_000


def with_calendar_features(base: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the decision date with its year, month and weekday, null for a malformed date."""
    require_columns(base, [KEY, TARGET, DECISION_DATE], "case_base")
    decision_date = F.col(DECISION_DATE)
    return (
        base.withColumn(DECISION_DATE, parse_iso_date(decision_date, strict))
        .withColumns(
            {
                "decision_year": F.year(decision_date),
                "decision_month": F.month(decision_date),
                "decision_weekday": iso_weekday(decision_date),
            }
        )
        .drop(DECISION_DATE)
    )


def join_case_tables(cases: DataFrame, *others: DataFrame) -> DataFrame:
    """Left join tables that have at most one row per case; unmatched cases get nulls.

    For chained joins, each table's columns are packed into one struct. A join copies a struct as a
    block of bytes, whereas it would copy the growing row field by field.
    """
    tables = [cases, *(other.drop(CHUNK) for other in others)]
    name_counts = Counter(name for df in tables for name in df.columns if name != KEY)
    if duplicate_cols := sorted(
        name for name, count in name_counts.items() if count > 1
    ):
        raise DataError(
            f"both sides of a merge have columns: {', '.join(duplicate_cols)}"
        )
    if len(others) < 2:
        return _left_join_all(tables)
    packed = {
        f"side_{index}": df.selectExpr(
            KEY, f"struct({all_except([KEY])}) AS side_{index}"
        )
        for index, df in enumerate(tables)
    }
    return _left_join_all(list(packed.values())).selectExpr(
        KEY, *(f"{name}.*" for name in packed)
    )


def case_ids(batch: DataFrame) -> DataFrame:
    """Return a batch's ids for semi joins, broadcast if small to avoid shuffling large tables."""
    ids = batch.select(KEY)
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_CASES else ids


def fill_history(mart: DataFrame, blocks: Sequence[FeatureBlock]) -> DataFrame:
    """Fill nulls (no history) with 0 in the blocks' columns, except those in ``null_in_mart``."""
    fill_cols = [
        name
        for block in blocks
        for name in block.columns
        if name not in block.null_in_mart
    ]
    return replace_columns(mart, {name: zero_if_null(name) for name in fill_cols})


def require_row_count(mart: DataFrame, expected: int) -> None:
    """Raise :class:`DataError` if the mart's row count differs from the base table's."""
    actual = mart.count()
    if actual != expected:
        raise DataError(f"merging changed the row count from {expected} to {actual}")


def restore_dropped_columns(mart: DataFrame, leading_schema: StructType) -> DataFrame:
    """Put the ``leading_schema`` columns first, adding any missing ones as typed nulls."""
    existing_cols = set(mart.columns) & set(leading_schema.names)
    return mart.selectExpr(
        *(
            (
                quote_identifier(field.name)
                if field.name in existing_cols
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
            )
            for field in leading_schema
        ),
        all_except(existing_cols),
    )


def pack_blocks(mart: DataFrame, blocks: Sequence[FeatureBlock]) -> DataFrame:
    """Replace each block's columns with one array ``<name>_block``, ordered by column name."""
    return mart.selectExpr(
        all_except(name for block in blocks for name in block.columns),
        *(
            f"{array_of(sorted(block.columns))} AS {block.name}_block"
            for block in blocks
        ),
    )


def audit_merges(base: DataFrame, blocks: Mapping[str, DataFrame]) -> DataFrame:
    """Report row counts before and after each successive join, plus matched and unmatched cases.

    A left join emits one row per match, or one row if there is none. Counting each case's rows in
    every table therefore gives the output size of every join, with a single shuffle of the keys.

    Raises:
        DataError: A block has duplicate cases, or a join changes the row count.
    """
    tables = [base, *blocks.values()]
    keys = reduce(
        DataFrame.unionByName,
        (df.selectExpr(KEY, f"{stage} AS stage") for stage, df in enumerate(tables)),
    )
    counts_by_case = aggregate(
        keys,
        [KEY],
        *(f"count_if(stage = {stage}) AS rows_{stage}" for stage in range(len(tables))),
    )
    rows_before, stage_exprs = "rows_0", []
    for stage, name in enumerate(blocks, start=1):
        rows_after = f"{rows_before} * greatest(rows_{stage}, 1)"
        stage_exprs.append(f"""struct(
                {stage} AS stage,
                '{name}' AS block,
                coalesce(sum(rows_{stage}), 0) AS block_rows,
                coalesce(sum({rows_before}), 0) AS rows_before,
                coalesce(sum({rows_after}), 0) AS rows_after,
                count_if(rows_0 > 0 AND rows_{stage} > 0) AS matched_cases,
                count_if(rows_0 > 0 AND rows_{stage} = 0) AS unmatched_cases,
                count_if(rows_0 = 0 AND rows_{stage} > 0) AS orphan_cases
            )""")
        rows_before = rows_after
    audit = pin(counts_by_case.selectExpr(f"inline({array_of(stage_exprs)})"))
    violations = audit.filter(
        "block_rows > matched_cases + orphan_cases OR rows_before != rows_after"
    )
    if violation := violations.first():
        raise DataError(f"block {violation.block} repeats cases: {violation.asDict()}")
    return audit


def _left_join_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Left join the tables in order using sort-merge joins.

    Every table grows with the number of cases, so none is broadcast, however small its files are.
    """
    return reduce(
        lambda left, right: left.join(right.hint("merge"), KEY, "left"), tables
    )
