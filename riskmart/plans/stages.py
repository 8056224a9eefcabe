"""Pipeline stages that build marts from raw tables, reusing materialized results."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riskmart import __version__
from riskmart.operators import blocks, categories, merging, profiling
from riskmart.operators.blocks import FeatureBlock
from riskmart.operators.rollup import get_measure_columns
from riskmart.schema import CATEGORICAL, KEY, feature_columns, require_columns
from riskmart.session import concurrently, pin
from riskmart.sources.tables import SCHEMA_DRIFT_TABLES, Inputs
from riskmart.sources.workspace import Check, Table, Workspace

log = logging.getLogger(__name__)

_CASE_TABLES = ("case_base", "case_static")


@dataclass(frozen=True)
class Mart:
    """A feature mart definition: the static training table joined with history feature blocks."""

    name: str
    blocks: tuple[FeatureBlock, ...] = ()

    @property
    def tables(self) -> tuple[str, ...]:
        """The names of the mart's raw source tables."""
        return (
            *_CASE_TABLES,
            *(table for block in self.blocks for table in block.sources),
        )

    def plus(self, name: str, block: FeatureBlock) -> "Mart":
        """Return a new mart with ``block`` appended."""
        return Mart(name, (*self.blocks, block))


STATIC_MART = Mart("static_features")
PERSON_MART = STATIC_MART.plus("merge_person", blocks.PERSON)
APPLPREV_MART = PERSON_MART.plus("merge_applprev", blocks.APPLPREV)
BUREAU_B_MART = APPLPREV_MART.plus("merge_bureau_b", blocks.BUREAU_B)
FULL_BUREAU_MART = BUREAU_B_MART.plus("merge_bureau_a1", blocks.BUREAU_A1)
LIGHT_BUREAU_MART = BUREAU_B_MART.plus("merge_bureau_a1_light", blocks.BUREAU_A1_LIGHT)
FINAL_MART = LIGHT_BUREAU_MART.plus("feature_mart", blocks.BUREAU_A2_LIGHT)


@dataclass(frozen=True)
class Stage:
    """A derived table that may already be materialized.

    ``origin`` is a fingerprint of its definition and input files. A materialized table with a
    different fingerprint is stale.
    """

    table: Table
    origin: str
    compute: Callable[[], DataFrame]
    check: Check | None = None

    def is_stored(self) -> bool:
        """Return whether the table is fully materialized and up to date."""
        return self.table.notes().get("origin") == self.origin

    def frame(self) -> DataFrame:
        """Read the materialized table if it is up to date, otherwise return a lazy plan.

        Spark can prune the lazy plan and optimize it together with downstream transformations.
        """
        return self.table.read() if self.is_stored() else self.compute()

    def store(self) -> DataFrame:
        """Return the materialized table, writing it first if it is missing or stale."""
        if self.is_stored():
            log.info("%s is up to date", self.table.home)
            return self.table.read()
        return self.table.replace(self.compute(), self.check, origin=self.origin)


class Stages:
    """Factory for the pipeline stages of one raw data directory and one output workspace."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.workspace = Workspace(spark, out_dir)

    @cached_property
    def cases_with_static(self) -> DataFrame:
        """All base cases with calendar features and all static columns, including sparse ones."""
        return merging.join_case_tables(*self._cases_and_static)

    def sparse_column_report(self) -> DataFrame:
        """Report nulls per column of :attr:`cases_with_static`, flagging columns the marts drop."""
        return profiling.sparse_columns(*self._cases_and_static)

    @cached_property
    def dropped_columns(self) -> list[str]:
        """The columns of :attr:`cases_with_static` that are too sparse to include in the marts."""
        dropped = [
            row.feature
            for row in self.sparse_column_report().filter("dropped").collect()
        ]
        log.info(
            "dropping %d nearly empty columns: %s", len(dropped), ", ".join(dropped)
        )
        return dropped

    def base(self, strict: bool = False) -> Stage:
        """Return the stage that adds calendar features to the base table."""

        def compute() -> DataFrame:
            return merging.with_calendar_features(self.inputs.read("case_base"), strict)

        return self._stage("base_features", strict, ["case_base"], compute)

    def block(self, block: FeatureBlock) -> Stage:
        """Return the stage that builds a history feature block."""

        def compute() -> DataFrame:
            return blocks.build_block(block, self.histories(block))

        return self._stage(f"{block.name}_features", block, block.sources, compute)

    def mart(self, mart: Mart) -> Stage:
        """Return the stage that builds a mart. Writes must match the base table's row count."""
        compute = partial(self._merge, mart)
        return self._stage(
            mart.name, mart, mart.tables, compute, self._require_base_rows
        )

    def category_codes(self) -> Stage:
        """Return the stage that builds ordinal codes for the marts' categorical columns.

        The codes do not depend on the target, so they are fitted on all cases. Computing them
        materializes the static mart, which downstream marts then reuse.
        """

        def compute() -> DataFrame:
            static_df = self.mart(STATIC_MART).store()
            return categories.ordinal_codes(
                static_df, feature_columns(static_df, CATEGORICAL)
            )

        return self._stage("category_codes", STATIC_MART, STATIC_MART.tables, compute)

    def case_features(self) -> Stage:
        """Return the stage that joins static and history features, partitioned by case ID range.

        Includes every case that appears in the static table or in any history block.
        """

        def compute() -> DataFrame:
            block_dfs = concurrently(
                self.spark, [self.block(b).store for b in FINAL_MART.blocks]
            )
            feature_dfs = [self.inputs.read("case_static"), *block_dfs]
            case_ids = reduce(
                DataFrame.union, (df.select(KEY) for df in feature_dfs)
            ).distinct()
            return pin(merging.join_case_tables(case_ids, *feature_dfs))

        tables = [table for table in FINAL_MART.tables if table != "case_base"]
        stage = self._stage("case_features", FINAL_MART, tables, compute)
        return replace(stage, table=self.workspace.case_table("case_features"))

    def with_history(self, cases: DataFrame, mart: Mart) -> DataFrame:
        """Join a mart's history feature blocks onto a DataFrame with one row per case."""
        self.inputs.read_all(mart.tables)
        block_dfs = [self.block(block).frame() for block in mart.blocks]
        return merging.fill_history(
            merging.join_case_tables(cases, *block_dfs), mart.blocks
        )

    def histories(self, block: FeatureBlock) -> dict[str, DataFrame]:
        """Read a block's source tables. Only tables with schema drift may lack measure columns."""
        tables = {}
        for table, features in block.sources.items():
            measures = get_measure_columns(features)
            optional_measures = measures if table in SCHEMA_DRIFT_TABLES else []
            tables[table] = self.inputs.read_with_measures(table, optional_measures)
            require_columns(tables[table], [KEY, *measures], table)
        return tables

    def _stage(
        self, name: str, definition: object, tables, compute, check=None
    ) -> Stage:
        fingerprints = [self.inputs.fingerprint(table) for table in tables]
        digest = hashlib.sha256(
            repr((__version__, definition, fingerprints)).encode()
        ).hexdigest()
        return Stage(self.workspace.table(name), digest, compute, check)

    @cached_property
    def _cases_and_static(self) -> tuple[DataFrame, DataFrame]:
        base_df, static_df = self.inputs.read_all(_CASE_TABLES).values()
        require_columns(static_df, [KEY], "case_static")
        return merging.with_calendar_features(base_df), static_df

    def _merge(self, mart: Mart) -> DataFrame:
        if not mart.blocks:
            return self.cases_with_static.drop(*self.dropped_columns)
        return self.with_history(self.mart(STATIC_MART).frame(), mart)

    def _require_base_rows(self, mart_df: DataFrame) -> None:
        merging.require_row_count(mart_df, self._base_rows)

    @cached_property
    def _base_rows(self) -> int:
        return self.inputs.read("case_base").count()
