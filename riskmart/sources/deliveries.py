"""Readers for tables delivered as multiple Parquet files or directories.

Deliveries are named ``<table>_<number>.parquet``; the number populates the ``chunk_no`` column.
Deliveries with the same schema share one scan, so query plans stay small as the file count grows.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from riskmart.schema import CHUNK, KEY, DataError
from riskmart.session import concurrently, small_frame
from riskmart.sources.files import Location

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]

_CATALOG_SCHEMA = """
    file_name string, column_position int, column_name string, data_type string, column_count int,
    readable boolean, error string
"""

FileSchema = tuple[tuple[str, DataType], ...]


@dataclass(frozen=True)
class Delivery:
    """A delivered Parquet file or directory, with its schema in column order or its read error."""

    path: str
    layout: FileSchema
    error: str | None = None


def inspect_footers(
    spark: SparkSession, locations: Sequence[Location]
) -> list[Delivery]:
    """Read each location's schema from its Parquet footer without scanning any rows."""

    def read_footer(path: str) -> Delivery:
        try:
            schema = spark.read.parquet(path).schema
        except (PySparkException, Py4JJavaError) as error:
            return Delivery(path, (), _root_cause_message(error))
        return Delivery(path, tuple((field.name, field.dataType) for field in schema))

    return concurrently(
        spark, [partial(read_footer, location.path) for location in locations]
    )


def catalog_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog every delivery in a directory: one row per column, or one error row if unreadable."""
    rows = []
    for delivery in inspect_footers(
        spark, list_parquet_entries(Location(spark, data_dir))
    ):
        name = delivery.path.rpartition("/")[2].removesuffix(".parquet")
        num_columns = len(delivery.layout)
        if delivery.error:
            rows.append((name, 0, None, None, None, False, delivery.error))
        for position, (column, data_type) in enumerate(delivery.layout, start=1):
            rows.append(
                (
                    name,
                    position,
                    column,
                    data_type.simpleString(),
                    num_columns,
                    True,
                    None,
                )
            )
    return small_frame(spark, rows, _CATALOG_SCHEMA)


def list_parquet_entries(folder: Location) -> list[Location]:
    """List the Parquet files and directories in ``folder``, excluding hidden ones Spark skips."""
    return [
        folder / name
        for name in folder.children()
        if re.fullmatch(r"[^._].*\.parquet", name)
    ]


def merge_schemas(file_schemas: Iterable[FileSchema]) -> dict[str, DataType]:
    """Merge schemas, keeping columns in first-seen order and widening each to a common type."""
    types_by_column = defaultdict(set)
    for file_schema in file_schemas:
        for name, data_type in file_schema:
            types_by_column[name].add(data_type)
    return {name: _common_type(types) for name, types in types_by_column.items()}


def chunk_number(table: str) -> Column:
    """Extract the delivery number from each row's source file path."""
    path_suffix = F.substring_index("_metadata.file_path", f"/{table}_", -1)
    return F.substring_index(path_suffix, ".", 1).cast("int").alias(CHUNK)


def list_delivery_locations(
    spark: SparkSession, data_dir: str, table: str
) -> list[Location]:
    """List the deliveries of ``table`` in ``data_dir``, sorted by delivery number."""
    folder = Location(spark, data_dir)
    pattern = re.compile(rf"{re.escape(table)}_([0-9]+)\.parquet")
    matches = filter(None, map(pattern.fullmatch, folder.children()))
    return [
        folder / match[0] for match in sorted(matches, key=lambda match: int(match[1]))
    ]


def read_strict(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's deliveries, requiring identical column names, order and types."""
    first, *others = deliveries = _find_deliveries(spark, data_dir, table)
    for other in others:
        if other.layout != first.layout:
            raise DataError(
                f"{other.path} has columns ({_format_schema(other.layout)}), "
                f"but {first.path} has ({_format_schema(first.layout)})"
            )
    return _scan(spark, table, first.layout, [delivery.path for delivery in deliveries])


def read_union_by_name(
    spark: SparkSession,
    data_dir: str,
    table: str,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Union a table's deliveries by column name, filling missing columns with nulls.

    A column whose type differs between deliveries is widened losslessly. If ``measures`` is given,
    the result contains the key, ``chunk_no``, ``measure_count`` (the number of measures present in
    the row's delivery) and each measure cast to double.
    """
    paths = defaultdict(list)
    for delivery in _find_deliveries(spark, data_dir, table):
        paths[delivery.layout].append(delivery.path)
    target_types = merge_schemas(paths)
    if measures is not None:
        target_types = {KEY: target_types[KEY], **dict.fromkeys(measures, DoubleType())}

    def read_aligned(schema: FileSchema) -> DataFrame:
        source_types = dict(schema)
        columns = {
            name: _widen_column(name, source_types.get(name), dtype)
            for name, dtype in target_types.items()
        }
        meta_columns = [columns.pop(KEY), CHUNK]
        if measures is not None:
            meta_columns.append(
                F.lit(len(source_types.keys() & set(measures))).alias("measure_count")
            )
        return _scan(spark, table, schema, paths[schema]).select(
            *meta_columns, *columns.values()
        )

    return reduce(DataFrame.unionByName, map(read_aligned, paths))


def _find_deliveries(spark: SparkSession, data_dir: str, table: str) -> list[Delivery]:
    deliveries = inspect_footers(spark, list_delivery_locations(spark, data_dir, table))
    if not deliveries:
        raise DataError(f"no delivery of {table} in {data_dir}")
    for delivery in deliveries:
        if delivery.error:
            raise DataError(f"cannot read {delivery.path}: {delivery.error}")
        if KEY not in dict(delivery.layout):
            raise DataError(f"{delivery.path} lacks required columns: {KEY}")
    return deliveries


def _root_cause_message(error: Exception) -> str:
    """Return the first line of the root cause's message, without stack traces."""
    return str(error).rpartition("Caused by: ")[2].strip().partition("\n")[0] or repr(
        error
    )


def _scan(
    spark: SparkSession, table: str, file_schema: FileSchema, paths: list[str]
) -> DataFrame:
    schema = StructType(
        [StructField(name, data_type) for name, data_type in file_schema]
    )
    data_columns = [name for name in schema.names if name not in (KEY, CHUNK)]
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .select(KEY, chunk_number(table), *data_columns)
    )


def _common_type(types: set[DataType]) -> DataType:
    if len(types) == 1:
        return next(iter(types))
    if all(data_type in _INTEGER_TYPES for data_type in types):
        return max(types, key=_INTEGER_TYPES.index)
    if all(isinstance(data_type, NumericType) for data_type in types):
        return DoubleType()
    return StringType()


def _widen_column(name: str, source_type: DataType | None, target_type: DataType):
    if source_type is None:
        return F.lit(None).cast(target_type).alias(name)
    value = F.col(name)
    widened = value.cast(target_type)
    if target_type == DoubleType() and isinstance(source_type, LongType | DecimalType):
        error_message = F.concat(
            F.lit(f"{name} doesn't fit a double: "), value.cast("string")
        )
        is_lossless = widened.try_cast(source_type).eqNullSafe(value)
        widened = F.when(is_lossless, widened).otherwise(F.raise_error(error_message))
    return widened.alias(name)


def _format_schema(file_schema: FileSchema) -> str:
    return ", ".join(
        f"{name} {data_type.simpleString()}" for name, data_type in file_schema
    )
