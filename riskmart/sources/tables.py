"""The lender's input tables, as batch and streaming sources."""

import logging
import re
from collections.abc import Sequence
from functools import partial
from itertools import starmap

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from riskmart.schema import CHUNK, DataError
from riskmart.session import concurrently, small_frame
from riskmart.sources import deliveries
from riskmart.sources.files import Location, fingerprint

log = logging.getLogger(__name__)

APPLICANT_TABLES = ("person_1", "person_2", "applprev_1")
BUREAU_TABLES = ("bureau_b_1", "bureau_b_2", "bureau_a_1", "bureau_a_2")
HISTORY_TABLES = (*APPLICANT_TABLES, *BUREAU_TABLES)
RAW_TABLES = ("case_base", "case_static", *HISTORY_TABLES)

# Tables that allow schema drift between files. All others require a consistent schema.
SCHEMA_DRIFT_TABLES = ("bureau_a_1", "bureau_a_2")

# Names of the raw tables in the lender's export, accepted as aliases when locating files.
EXPORT_NAMES = {
    "case_base": "train_base",
    "case_static": "train_static_0",
    "person_1": "train_person_1",
    "person_2": "train_person_2",
    "applprev_1": "train_applprev_1",
    "applprev_2": "train_applprev_2",
    "bureau_b_1": "train_credit_bureau_b_1",
    "bureau_b_2": "train_credit_bureau_b_2",
    "bureau_a_1": "train_credit_bureau_a_1",
    "bureau_a_2": "train_credit_bureau_a_2",
}

_CATALOG_SCHEMA = "table_name string, column_position int, column_name string, data_type string, column_count int"


class Inputs:
    """Reader for tables stored as ``<table>.parquet`` or as ``<table>_<n>.parquet`` deliveries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.home = Location(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, list] = {}
        self._entries = set(self.home.children())
        # A numeric suffix may be either a delivery number or part of the table name.
        names = [entry.removesuffix(".parquet") for entry in self._entries]
        self._stems = {*names, *(re.sub(r"_[0-9]+$", "", name) for name in names)}

    def has(self, table: str) -> bool:
        """Return whether the table exists in either file layout."""
        return bool(self._locations(table))

    def read(self, table: str) -> DataFrame:
        """Read the full table and lowercase its column names."""
        return _lowercase_column_names(self._as_stored(table))

    def read_all(self, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name, reading their Parquet footers concurrently."""
        dfs = concurrently(self.spark, [partial(self.read, table) for table in tables])
        return dict(zip(tables, dfs, strict=True))

    def read_with_measures(self, table: str, measures: Sequence[str]) -> DataFrame:
        """Read the table with all ``measures`` columns, using null where a file lacks one."""
        df = self.read(table)
        missing = [name for name in measures if name not in df.columns]
        return (
            df.withColumns(dict.fromkeys(missing, F.lit(None).cast("double")))
            if missing
            else df
        )

    def stream(
        self, table: str, ddl: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table, in either file layout, as a stream with an explicit schema."""
        if not self.has(table):
            raise DataError(
                f"{self.home} has neither {table}.parquet nor {table}_<n>.parquet"
            )
        reader = self.spark.readStream.schema(ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files modified more than a week before the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if self._is_whole(table):
            # A file stream requires a directory or a glob; a glob can also match a single file.
            return reader.parquet(f"{self.home}/{{{self._whole(table).name}}}")
        name = self._stored_name(table)
        digit_globs = ",".join("[0-9]" * n for n in range(1, 11))
        df = reader.parquet(f"{self.home}/{name}_{{{digit_globs}}}.parquet")
        return df.withColumn(CHUNK, deliveries.chunk_number(name)).select(df.columns)

    def fingerprint(self, table: str) -> list:
        """Return a cached fingerprint of the table's files for change detection."""
        if table not in self._fingerprints:
            self._fingerprints[table] = fingerprint(self._locations(table))
        return self._fingerprints[table]

    def catalog(self, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
        """Return one row per column of each table. Unreadable files are logged and skipped."""

        def describe(table: str) -> list[tuple]:
            if not self.has(table):
                log.warning("cannot read %s: it is not in %s", table, self.home)
            columns = self._stored_columns(table)
            return [
                (table, position, name, data_type.simpleString(), len(columns))
                for position, (name, data_type) in enumerate(columns.items(), start=1)
            ]

        results = concurrently(
            self.spark, [partial(describe, table) for table in tables]
        )
        return small_frame(
            self.spark, [row for rows in results for row in rows], _CATALOG_SCHEMA
        )

    def _stored_columns(self, table: str) -> dict[str, DataType]:
        """Merge the Parquet footer schemas in one Spark job, falling back to per-file reads."""
        locations = self._locations(table)
        if self._is_whole(table) and not locations[0].is_file():
            try:
                merged_schema = self.spark.read.parquet(
                    locations[0].path, mergeSchema=True
                ).schema
                return {field.name: field.dataType for field in merged_schema}
            except (PySparkException, Py4JJavaError):
                locations = deliveries.list_parquet_entries(locations[0]) or locations
        files = deliveries.inspect_footers(self.spark, locations)
        for file in files:
            if file.error:
                log.warning("cannot read %s from %s: %s", table, file.path, file.error)
        return deliveries.merge_schemas(file.layout for file in files)

    def _stored_name(self, table: str) -> str:
        names = (table, EXPORT_NAMES.get(table))
        return next((name for name in names if name in self._stems), table)

    def _whole(self, table: str) -> Location:
        return self.home / f"{self._stored_name(table)}.parquet"

    def _is_whole(self, table: str) -> bool:
        return self._whole(table).name in self._entries

    def _locations(self, table: str) -> list[Location]:
        if self._is_whole(table):
            return [self._whole(table)]
        return deliveries.list_delivery_locations(
            self.spark, self.home.path, self._stored_name(table)
        )

    def _as_stored(self, table: str) -> DataFrame:
        if table not in self._opened:
            if self._is_whole(table):
                reader = self.spark.read
                if table in SCHEMA_DRIFT_TABLES and (
                    columns := self._stored_columns(table)
                ):
                    reader = reader.schema(
                        StructType([*starmap(StructField, columns.items())])
                    )
                df = reader.parquet(self._whole(table).path)
            elif table in SCHEMA_DRIFT_TABLES:
                df = deliveries.read_union_by_name(
                    self.spark, self.home.path, self._stored_name(table)
                )
            else:
                df = deliveries.read_strict(
                    self.spark, self.home.path, self._stored_name(table)
                )
            self._opened[table] = df
        return self._opened[table]


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)
