"""Shared column names and helpers for inspecting and validating DataFrame schemas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

KEY = "case_id"
TARGET = "target"
WEEK = "week_num"
CHUNK = "chunk_no"
SPLIT = "split"
MODEL = "model_name"
PROBABILITY = "default_probability"
GROUP_NUMBERS = ("num_group1", "num_group2")

NUMERIC = "numeric"
BOOLEAN = "boolean"
CATEGORICAL = "categorical"


class DataError(ValueError):
    """Raised when input data violates a constraint that a job relies on."""


def column_class(data_type: DataType) -> str:
    """Classify a data type as numeric, boolean or categorical (all other types)."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return BOOLEAN if isinstance(data_type, BooleanType) else CATEGORICAL


def feature_columns(df: DataFrame, *column_classes: str) -> list[str]:
    """Return the feature column names in schema order, optionally filtered by column class."""
    return [
        field.name
        for field in df.schema
        if field.name not in (KEY, TARGET, CHUNK, SPLIT)
        and (not column_classes or column_class(field.dataType) in column_classes)
    ]


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in ``names`` that exist in ``df``."""
    available = set(df.columns)
    return [name for name in names if name in available]


def week_or_null(df: DataFrame) -> Column:
    """Return the week column, or a null column if it is missing. Only weekly metrics need it."""
    return F.col(WEEK) if WEEK in df.columns else F.lit(None).cast("int").alias(WEEK)


def require_columns(df: DataFrame, names: Iterable[str], table: str) -> None:
    """Validate that ``df`` has all of ``names``, or raise a DataError listing missing columns."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise DataError(f"{table} lacks required columns: {', '.join(missing)}")
