"""Helpers for comparing Spark results with DuckDB's and for building small input directories."""

import math
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskmart.sources.tables import RAW_TABLES

ALL_TABLES = (*RAW_TABLES, "applprev_2", "score_log", "scoring_requests", "model_store")

NAN = float("nan")
INF = float("inf")


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, order, types and rows (as a multiset) match the query result."""
    assert_same_table(actual_df.toArrow(), run_sql(data_dir, query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal within float tolerance, ignoring row order."""
    assert _layout(actual) == _layout(expected)
    assert_same_rows(_to_rows(actual), _to_rows(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that two row lists match within float tolerance, ignoring order. NaN equals NaN."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _approx_equal(
            row, expected_row
        ), f"{tuple(row)} != {tuple(expected_row)}"


def read_table(data_dir: str, name: str) -> pa.Table:
    """Read an input table from Parquet."""
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def with_column(table: pa.Table, name: str, values) -> pa.Table:
    """Return the table with one column's values replaced."""
    return table.set_column(table.schema.get_field_index(name), name, values)


def copy_tables(source_dir: str, target_dir: Path, table_names=ALL_TABLES) -> str:
    """Copy input tables into a directory where a test can modify them."""
    for name in table_names:
        write_table(target_dir, name, read_table(source_dir, name))
    return str(target_dir)


def pairwise_auc(labels, scores) -> float:
    """Compute AUC by comparing every positive (default) case with every negative case."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def write_table(data_dir: Path, name: str, table: pa.Table) -> None:
    """Write an input table as a single Parquet file."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet")


def add_file(data_dir: Path, name: str, rows: pa.Table) -> None:
    """Append a part file to an input table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def list_latest_files(out_dir: Path, output_name: str, pattern: str) -> list[Path]:
    """List the files matching a glob pattern in the latest version of an output."""
    return sorted(max((out_dir / output_name).iterdir()).rglob(pattern))


@contextmanager
def corrupt_other_ranges(case: int, out_dir: Path):
    """Temporarily corrupt every case ID range partition in a workspace except this case's."""
    backups = {}
    for table_dir in (out_dir / "tables").iterdir():
        files = table_dir.glob("*/first_case=*/*.parquet")
        starts = {file: int(file.parent.name.partition("=")[2]) for file in files}
        keep_start = max(
            (start for start in starts.values() if start <= case), default=None
        )
        backups |= {
            file: file.read_bytes()
            for file, start in starts.items()
            if start != keep_start
        }
    assert backups
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"array<{format_type(data_type.value_type)}>"
        return str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.10g}"))
    if isinstance(value, list | tuple):
        return (2, tuple(map(_sort_key, value)))
    return (2, value)


def _approx_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    return left == right
