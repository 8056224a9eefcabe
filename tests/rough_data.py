"""Generate a copy of the input tables with synthetic data quality issues for testing."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskmart.sources.tables import HISTORY_TABLES
from tests.support import ALL_TABLES, INF, NAN, add_file, read_table, with_column

NON_NULL_COLUMNS = {
    "case_id",
    "target",
    "chunk_no",
    "model_name",
    "request_id",
    "received_at",
}
FILES_PER_TABLE = 3


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Write a dirty copy of all tables, preserving only unique key and non-null constraints."""
    rng = np.random.default_rng(7)
    for name in ALL_TABLES:
        table = read_table(source_dir, name)
        if name != "model_store":
            table = _inject_dirty_values(table, name, rng)
        if name in (*HISTORY_TABLES, "score_log", "scoring_requests"):
            duplicates = table.take(rng.integers(len(table), size=len(table) // 2))
            if name in HISTORY_TABLES:
                skewed_keys = pa.repeat(table["case_id"][0], len(duplicates))
                duplicates = with_column(duplicates, "case_id", skewed_keys)
            table = pa.concat_tables([table, duplicates, table.slice(0, 20)])
        for row_indices in np.array_split(rng.permutation(len(table)), FILES_PER_TABLE):
            add_file(target_dir, name, table.take(row_indices))


def _inject_dirty_values(
    table: pa.Table, name: str, rng: np.random.Generator
) -> pa.Table:
    for field in table.schema:
        if field.name in NON_NULL_COLUMNS:
            continue
        faults = [
            (None, 0.98 if field.name in ("isstaff_130l", "maxdpd12m_108p") else 0.05)
        ]
        if field.type == pa.float64():
            faults.append((NAN, 0.01))
            if name == "case_static":
                faults += [(INF, 0.005), (-INF, 0.005), (1e39, 0.002)]
        if field.type == pa.string() and name == "case_static":
            faults += [
                ("", 0.01),
                ("__MISSING__", 0.01),
                ("～", 0.01),
                ("\U0001f3e6", 0.01),
            ]
        values = table[field.name]
        for value, fraction in faults:
            mask = rng.random(len(table)) < fraction
            values = pc.if_else(mask, pa.scalar(value, field.type), values)
        table = with_column(table, field.name, values)
    return table
