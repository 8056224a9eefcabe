"""Versioned storage for the tables, reports and models that jobs produce.

Every write goes to a new version directory, ``<root>/<name>/v000001``, and is committed by adding
its manifest. Readers use the latest committed version, so writes are atomic and a failed job
leaves the previous version current. Old versions are never deleted, since readers may still be
using them. Each output supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmart.functions.expressions import constant_array
from riskmart.schema import KEY, DataError
from riskmart.session import shared_dir
from riskmart.sources.files import Location

MANIFEST = "_manifest.json"
MAX_PENDING_UPSERTS = 16
APPENDS_PER_COMPACTION = 16
CASES_PER_RANGE = 1 << 16

_RANGE_COLUMN = "first_case"
_MIN_CASE_ID = -(2**63)
_VERSION_PATTERN = re.compile(r"v(\d+)")

Check = Callable[[DataFrame], None]


class VersionedOutput:
    """A named output stored as a sequence of versions."""

    def __init__(self, location: Location):
        self.home = location
        self.spark = location.spark

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest_finished() is not None

    def folder(self) -> Location:
        """Return the directory of the latest committed version."""
        folder = self._newest_finished()
        if folder is None:
            raise FileNotFoundError(f"nothing has been published under {self.home}")
        return folder

    def notes(self) -> dict:
        """Return the current version's commit metadata, or an empty dict if there is none."""
        return self._manifest().get("notes", {})

    @contextmanager
    def new_version(self, **manifest) -> Iterator[Location]:
        """Yield a new version directory and commit it if the block succeeds."""
        version = max(self._numbers(), default=0) + 1
        folder = self._version(version)
        yield folder
        (folder / MANIFEST).write_text(json.dumps({**manifest, "version": folder.name}))

    def _version(self, version: int) -> Location:
        return self.home / f"v{version:06d}"

    def _numbers(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self.home.children())
        return sorted(int(match[1]) for match in matches if match)

    def _newest_finished(self) -> Location | None:
        folders = map(self._version, reversed(self._numbers()))
        return next(
            (folder for folder in folders if (folder / MANIFEST).exists()), None
        )

    def _manifest(self) -> dict:
        folder = self._newest_finished()
        return json.loads((folder / MANIFEST).read_text()) if folder else {}


class Table(VersionedOutput):
    """A versioned Parquet table with incremental appends and upserts."""

    def replace(self, df: DataFrame, check: Check | None = None, **notes) -> DataFrame:
        """Overwrite the table with ``df``, running ``check`` on the written rows before commit."""
        with self.new_version(
            schema=df.schema.jsonValue(), earlier=[], notes=notes
        ) as folder:
            df.write.parquet(folder.path)
            written = self.spark.read.schema(df.schema).parquet(folder.path)
            if check:
                check(written)
        return written

    def append(self, df: DataFrame, **notes) -> None:
        """Append rows without changing existing ones.

        Tiered compaction merges every sixteen parts into one larger part, so the part count and
        write amplification grow only logarithmically with the number of appends.
        """
        manifest = self._manifest()
        parts = self._parts(manifest)
        append_count = manifest.get("appends", 0) + 1
        cutoff, carry = len(parts), append_count
        while carry % APPENDS_PER_COMPACTION == 0:
            cutoff = cutoff - APPENDS_PER_COMPACTION + 1
            carry = carry // APPENDS_PER_COMPACTION
        if parts[cutoff:]:
            df = self._scan(manifest, parts[cutoff:]).unionByName(df)
        self._extend(df, earlier=parts[:cutoff], appends=append_count, notes=notes)

    def upsert(self, df: DataFrame, key: Sequence[str], **notes) -> None:
        """Upsert rows by ``key``, whose columns must not be null.

        Pending upserts are merged on read with the last full snapshot. To bound read cost, they are
        compacted into a new snapshot when too many accumulate. For large tables, see
        :class:`CaseTable`.
        """
        parts = self._parts(self._manifest())
        if len(parts) > MAX_PENDING_UPSERTS:
            self.replace(_apply_upserts(self.read(), df, list(key)), **notes)
        else:
            self._extend(df, earlier=parts, key=list(key), notes=notes)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        manifest = json.loads((self.folder() / MANIFEST).read_text())
        parts = self._parts(manifest)
        key = manifest.get("key")
        if not (key and parts[1:]):
            return self._scan(manifest, parts)
        base, *deltas = (self._scan(manifest, [part]) for part in parts)
        return _apply_upserts(base, _get_latest_rows(deltas, key), key)

    def _scan(self, manifest: dict, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*((self.home / part).path for part in parts))

    def _extend(self, df: DataFrame, **manifest) -> None:
        with self.new_version(schema=df.schema.jsonValue(), **manifest) as folder:
            df.write.parquet(folder.path)

    @staticmethod
    def _parts(manifest: dict) -> list[str]:
        if "ranges" in manifest:
            return list(filter(None, manifest["ranges"].values()))
        return [*manifest["earlier"], manifest["version"]] if manifest else []


class CaseTable(Table):
    """A table range-partitioned by case id, so updates read and rewrite only affected partitions.

    Every id whose hash is a multiple of ``CASES_PER_RANGE`` starts a partition. Partitions split
    automatically as cases are added, and their count scales with cases rather than writes.
    """

    def replace(self, df: DataFrame, check: Check | None = None, **notes) -> DataFrame:
        """Overwrite the table with ``df`` if it passes ``check``. Writing scans ``df`` twice."""
        if check:
            check(df)
        ranges = self._ranges({})
        self._rewrite(df, ranges, *self._locate(df, ranges), notes)
        return self.read()

    def append(self, df: DataFrame, **notes) -> None:
        """Append rows."""
        self.merge(df, lambda existing: existing.unionByName(df), **notes)

    def upsert(self, df: DataFrame, key: Sequence[str], **notes) -> None:
        """Upsert rows by ``key``, which must include the case id."""
        self.merge(
            df, lambda existing: _apply_upserts(existing, df, list(key)), **notes
        )

    def merge(
        self, updates: DataFrame, combine: Callable[[DataFrame], DataFrame], **notes
    ) -> None:
        """Rewrite the partitions affected by ``updates`` by applying ``combine`` to their rows."""
        manifest = self._manifest() or {"schema": updates.schema.jsonValue()}
        ranges = self._ranges(manifest)
        affected, new_starts = self._locate(updates, ranges)
        existing = self._scan(
            manifest, [ranges[start] for start in affected if ranges[start]]
        )
        self._rewrite(combine(existing), ranges, affected, new_starts, notes)

    def read_near(self, cases: DataFrame) -> DataFrame:
        """Read all rows of the partitions that cover the given case ids."""
        manifest = self._manifest()
        ranges = self._ranges(manifest)
        starts, _ = self._locate(cases, ranges)
        return self._scan(
            manifest, [ranges[start] for start in starts if ranges[start]]
        )

    def _ranges(self, manifest: dict) -> dict[int, str | None]:
        """Map each partition's start id to its directory, or to None if it is empty."""
        if "earlier" in manifest:
            raise DataError(
                f"{self.home} isn't kept in ranges of cases; use a new workspace"
            )
        return {
            int(k): part
            for k, part in manifest.get("ranges", {_MIN_CASE_ID: None}).items()
        }

    @staticmethod
    def _locate(
        cases: DataFrame, starts: Collection[int]
    ) -> tuple[list[int], list[int]]:
        """Return the start ids of partitions covering ``cases``, and boundary ids in ``cases``."""
        boundary = F.when(
            F.pmod(F.xxhash64(KEY), F.lit(CASES_PER_RANGE)) == 0, F.col(KEY)
        )
        splits = dict(
            cases.groupBy(_find_range_start(starts))
            .agg(F.collect_set(boundary))
            .collect()
        )
        return list(splits), [
            case_id for case_ids in splits.values() for case_id in case_ids
        ]

    def _rewrite(
        self,
        df: DataFrame,
        ranges: dict,
        affected: list[int],
        new_starts: list[int],
        notes: dict,
    ) -> None:
        starts = {*affected, *new_starts}
        partitioned = df.withColumn(
            _RANGE_COLUMN, _find_range_start({_MIN_CASE_ID, *starts})
        ).repartition(_RANGE_COLUMN)
        with self.new_version(
            schema=df.schema.jsonValue(), ranges=ranges, notes=notes
        ) as folder:
            partitioned.sortWithinPartitions(_RANGE_COLUMN, KEY).write.partitionBy(
                _RANGE_COLUMN
            ).parquet(folder.path)
            written = set(folder.children())
            for start in starts:
                name = f"{_RANGE_COLUMN}={start}"
                ranges[start] = f"{folder.name}/{name}" if name in written else None


class Workspace:
    """A directory of named outputs. The root defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(
            spark, root or f"{shared_dir(spark)}/riskmart/{uuid.uuid4().hex}"
        )

    def table(self, name: str) -> Table:
        """Return a handle to a Parquet table."""
        return Table(self.root / "tables" / name)

    def case_table(self, name: str) -> CaseTable:
        """Return a handle to a Parquet table partitioned for small case updates and lookups."""
        return CaseTable(self.root / "tables" / name)

    def report(self, name: str) -> VersionedOutput:
        """Return a handle to a CSV, JSON or text report."""
        return VersionedOutput(self.root / "reports" / name)

    def model(self, name: str) -> VersionedOutput:
        """Return a handle to a saved model."""
        return VersionedOutput(self.root / "models" / name)

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str],
        per: str | None = None,
    ) -> None:
        """Publish an aggregated report as one sorted CSV file, or one per value of ``per``."""
        partition_cols = {f"{per}_folder": _safe_folder_name(per)} if per else {}
        sorted_df = _repartition_report(
            df.withColumns(partition_cols), partition_cols
        ).sortWithinPartitions(*partition_cols, *order_by)
        with self.report(name).new_version() as folder:
            sorted_df.write.partitionBy(*partition_cols).csv(
                folder.path,
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )

    def write_json(self, name: str, df: DataFrame) -> None:
        """Publish summary rows as JSON Lines, including null fields."""
        with self.report(name).new_version() as folder:
            _repartition_report(df, ()).write.json(folder.path, ignoreNullFields=False)

    def write_text(self, name: str, df: DataFrame, per: Sequence[str] = ()) -> None:
        """Publish the single text column of ``df`` as one file, or one per value of ``per``."""
        with self.report(name).new_version() as folder:
            _repartition_report(df, per).write.partitionBy(*per).text(folder.path)

    def write_summary(self, name: str, summary: dict) -> None:
        """Publish a single JSON document."""
        with self.report(name).new_version() as folder:
            (folder / "summary.json").write_text(json.dumps(summary, indent=2))

    def read_summary(self, name: str) -> dict:
        """Read a published JSON document."""
        return json.loads(self.summary_file(name).read_text())

    def summary_file(self, name: str) -> Location:
        """Return the location of the latest :meth:`write_summary` output for this name."""
        return self.report(name).folder() / "summary.json"


def _find_range_start(starts: Collection[int]) -> Column:
    """Binary search ``starts`` for the largest value at or below the row's case id."""
    bounds = constant_array(sorted(starts), "bigint")
    steps = constant_array(
        (2**n for n in reversed(range(len(starts).bit_length()))), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step) <= F.col(KEY), index + step
        ).otherwise(index)

    return F.get(bounds, F.aggregate(steps, F.lit(0), advance)).alias(_RANGE_COLUMN)


def _safe_folder_name(column: str) -> Column:
    """Sanitize text into a short, portable directory name, with a hash to avoid collisions."""
    prefix = f"left(regexp_replace({column}, '[^A-Za-z0-9]', '_'), 64)"
    return F.expr(f"concat({prefix}, '-', left(md5({column}), 12))")


def _repartition_report(report: DataFrame, per: Collection[str]) -> DataFrame:
    return report.repartition(*per) if per else report.repartition(1)


def _apply_upserts(
    existing: DataFrame, updates: DataFrame, key: list[str]
) -> DataFrame:
    return updates.unionByName(existing.join(updates.select(key), key, "left_anti"))


def _get_latest_rows(
    parts_oldest_first: Sequence[DataFrame], key: list[str]
) -> DataFrame:
    combined, *remaining = [
        part.select(*key, F.struct("*").alias("row"), F.lit(sequence).alias("sequence"))
        for sequence, part in enumerate(parts_oldest_first)
    ]
    if not remaining:
        return combined.select("row.*")
    for part in remaining:
        combined = combined.unionByName(part)
    return (
        combined.groupBy(key)
        .agg(F.max_by("row", "sequence").alias("row"))
        .select("row.*")
    )
