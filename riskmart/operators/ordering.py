"""Running sums and row numbers over groups of any size.

A window partitioned by model or feature would process a whole group in one task. Instead, rows are
range-partitioned into ordered ranges of similar size. Each range is summed independently, and only
the per-range totals are combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.expressions import aggregate
from riskmart.session import pin_measured

RANGE_COLUMN = "range_no"


def assign_ranges(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``range_no``, which is non-decreasing in ``order_col`` within each group.

    Rows should be unique on the group and order columns, as ties share a range. Range boundaries
    are sampled, so a plan must use the result only once or :func:`~riskmart.session.pin` it.
    """
    return df.repartitionByRange(*group_cols, order_col).withColumn(
        RANGE_COLUMN, F.spark_partition_id()
    )


def partition_by_range(
    ranged_df: DataFrame, num_ranges: int | None = None
) -> DataFrame:
    """Give each range its own partition for windows and joins, avoiding skew from hash collisions.

    ``num_ranges`` defaults to the number of shuffle partitions, the maximum possible range count.
    """
    shuffle_partitions = int(
        ranged_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return ranged_df.repartitionById(num_ranges or shuffle_partitions, RANGE_COLUMN)


def cumulative_window(group_cols: Sequence[str], order_col: str) -> str:
    """Return a SQL window clause spanning from a group's first row to the current row."""
    return f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"


def with_running_sums(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<value>`` (inclusive) and ``total_<value>`` within non-null groups."""
    ranged_df, metrics = pin_measured(
        assign_ranges(df, group_cols, order_col), last=f"max({RANGE_COLUMN})"
    )
    range_keys = [*group_cols, RANGE_COLUMN]
    num_ranges = (metrics["last"] or 0) + 1
    offsets = aggregate(
        ranged_df,
        range_keys,
        *(
            f"sum(sum({v})) {cumulative_window(group_cols, RANGE_COLUMN)} - sum({v}) AS before_{v}"
            for v in value_cols
        ),
        *(
            f"sum(sum({v})) OVER (PARTITION BY {', '.join(group_cols)}) AS total_{v}"
            for v in value_cols
        ),
    )
    local_sums = (
        f"sum({v}) {cumulative_window(range_keys, order_col)} AS within_{v}"
        for v in value_cols
    )
    return (
        partition_by_range(ranged_df, num_ranges)
        .selectExpr("*", *local_sums)
        .join(partition_by_range(offsets, num_ranges), range_keys)
        .selectExpr(
            *df.columns,
            *(f"before_{v} + within_{v} AS running_{v}" for v in value_cols),
            *(f"total_{v}" for v in value_cols),
        )
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add consecutive, zero-based row numbers within each group."""
    counted = with_running_sums(
        df.selectExpr("*", "1 AS one"), group_cols, order_col, ["one"]
    )
    return counted.selectExpr(*df.columns, f"int(running_one - 1) AS {output_col}")
