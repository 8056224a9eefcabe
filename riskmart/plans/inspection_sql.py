"""Reference DuckDB SQL for the inspection jobs, used by the tests to verify their output."""

from riskmart.plans import marts_sql
from riskmart.sources.tables import (
    APPLICANT_TABLES,
    BUREAU_TABLES,
    HISTORY_TABLES,
    RAW_TABLES,
)

_CHUNKED_TABLES = ("case_static", "applprev_1", "bureau_a_1", "bureau_a_2")
_TWO_LEVEL_TABLES = ("person_2", "applprev_2", "bureau_b_2", "bureau_a_2")

_COLUMN_CLASS = """
CASE column_type WHEN 'VARCHAR' THEN 'categorical' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'numeric' END
"""


def _null_counts_sql(table: str) -> str:
    return f"""
    SELECT feature, row_count - filled AS null_count,
           null_count / row_count AS null_ratio, row_count
    FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
        ON COLUMNS(* EXCLUDE (row_count)) INTO NAME feature VALUE filled
    )
    """


def _with_chunk_no_sql(table: str) -> str:
    return (
        table if table in _CHUNKED_TABLES else f"(SELECT *, 0 AS chunk_no FROM {table})"
    )


def _file_profile_sql(table: str) -> str:
    group1_count_sql = (
        "count(DISTINCT [num_group1])" if table != "case_static" else "NULL::BIGINT"
    )
    group2_count_sql = (
        "count(DISTINCT [num_group2])" if table in _TWO_LEVEL_TABLES else "NULL::BIGINT"
    )
    return f"""
    SELECT '{table}' AS table_name, chunk_no, feature,
           (row_number() OVER (PARTITION BY chunk_no ORDER BY filled, feature))::INT AS null_rank,
           row_count - filled AS null_count, null_count / row_count AS null_ratio, row_count,
           (count(*) OVER (PARTITION BY chunk_no))::INT AS column_count,
           distinct_cases, distinct_group1, distinct_group2
    FROM (
        UNPIVOT (
            SELECT chunk_no, count(COLUMNS(* EXCLUDE (chunk_no)))
            FROM {_with_chunk_no_sql(table)} GROUP BY chunk_no
        ) ON COLUMNS(* EXCLUDE (chunk_no)) INTO NAME feature VALUE filled
    ) JOIN (
        SELECT chunk_no, count(*) AS row_count, count(DISTINCT case_id) AS distinct_cases,
               {group1_count_sql} AS distinct_group1, {group2_count_sql} AS distinct_group2
        FROM {_with_chunk_no_sql(table)} GROUP BY chunk_no
    ) USING (chunk_no)
    QUALIFY null_rank <= 30
    """


def _key_audit_sql(table: str) -> str:
    key_columns = "case_id, num_group1" + (
        ", num_group2" if table in _TWO_LEVEL_TABLES else ""
    )
    per_key_sql = f"(SELECT count(*) AS n FROM {table} GROUP BY {key_columns})"
    per_case_sql = f"""(
        SELECT count(*) AS n, count(DISTINCT chunk_no) AS chunks
        FROM {_with_chunk_no_sql(table)} GROUP BY case_id
    )"""
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(DISTINCT case_id) AS distinct_cases,
           (SELECT count(*) FROM {per_key_sql}) AS distinct_keys,
           (SELECT count(*) FROM {per_key_sql} WHERE n > 1) AS repeated_keys,
           (SELECT coalesce(max(n), 0) FROM {per_case_sql}) AS max_rows_per_case,
           (SELECT count(*) FROM {per_case_sql} WHERE chunks > 1) AS split_cases
    FROM {table}
    """


CATALOG_SCHEMAS = f"""
SELECT table_name, ordinal_position::INT AS column_position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(data_type) END AS data_type,
       (count(*) OVER (PARTITION BY table_name))::INT AS column_count
FROM information_schema.columns WHERE table_name IN {RAW_TABLES}
"""

INSPECT_BASE = f"""
WITH missing AS ({_null_counts_sql("case_base")})
SELECT 'shape' AS section, 'rows' AS item, count(*) AS n, NULL::DOUBLE AS ratio FROM case_base
UNION ALL SELECT 'shape', 'columns', count(*), NULL FROM missing
UNION ALL SELECT 'target', target::VARCHAR, count(*), count(*) / sum(count(*)) OVER ()
          FROM case_base GROUP BY target
UNION ALL SELECT 'missing', feature, null_count, null_ratio FROM missing
"""

INSPECT_STATIC = f"""
SELECT * EXCLUDE (table_name, distinct_group1, distinct_group2)
FROM ({_file_profile_sql("case_static")})
"""

INSPECT_APPLICANT_HISTORY = " UNION ALL ".join(map(_file_profile_sql, APPLICANT_TABLES))

INSPECT_APPLPREV_DETAILS = _file_profile_sql("applprev_2")
INSPECT_BUREAU_FILES = " UNION ALL ".join(map(_file_profile_sql, BUREAU_TABLES))

HISTORY_KEY_AUDIT = " UNION ALL ".join(map(_key_audit_sql, HISTORY_TABLES))

SPARSE_COLUMN_REPORT = f"""
SELECT feature, null_count, null_ratio,
       100 * null_count > 95 * row_count AND feature NOT IN ('case_id', 'target') AS dropped
FROM ({_null_counts_sql(f"({marts_sql.CASES_WITH_STATIC})")})
"""

INSPECT_TRAINING_TABLE = f"""
WITH kept AS (
    SELECT feature, null_count, null_ratio, {_COLUMN_CLASS} AS column_class
    FROM ({SPARSE_COLUMN_REPORT})
    JOIN (DESCRIBE {marts_sql.CASES_WITH_STATIC}) ON column_name = feature
    WHERE NOT dropped
)
SELECT 'shape' AS section, 'rows' AS item, count(*) AS n, NULL::DOUBLE AS ratio FROM case_base
UNION ALL SELECT 'shape', 'columns', count(*), NULL FROM kept
UNION ALL SELECT 'class', column_class, count(feature), NULL
          FROM (SELECT unnest(['numeric', 'boolean', 'categorical']) AS column_class)
          LEFT JOIN kept USING (column_class) GROUP BY column_class
UNION ALL SELECT 'target', target::VARCHAR, count(*), count(*) / sum(count(*)) OVER ()
          FROM case_base GROUP BY target
UNION ALL (SELECT 'missing', feature, null_count, null_ratio FROM kept
           ORDER BY null_count DESC, feature LIMIT 30)
"""

PROFILE_FEATURE_MART = f"""
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({marts_sql.FLAT_FEATURE_MART}))
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(*)))
)
SELECT feature, {_COLUMN_CLASS} AS column_class,
       count(*) - count(cell) AS null_count, null_count / count(*) AS null_ratio,
       CASE WHEN column_class = 'numeric'
            THEN count(*) FILTER (NOT isfinite(try_cast(cell AS DOUBLE))) END AS nonfinite_count,
       CASE WHEN column_class = 'numeric'
            THEN count(*) FILTER (try_cast(cell AS DOUBLE) = 0) END AS zero_count
FROM cells JOIN (DESCRIBE {marts_sql.FLAT_FEATURE_MART}) ON column_name = feature
WHERE feature NOT IN (SELECT feature FROM ({SPARSE_COLUMN_REPORT}) WHERE dropped)
GROUP BY feature, column_class
"""
