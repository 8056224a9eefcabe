"""DuckDB reference queries that define the expected output of the preparation jobs in tests."""

from riskmart.plans import marts_sql
from riskmart.plans.marts_sql import (
    CALENDAR_COLUMNS,
    STATIC_BOOLEAN_COLUMNS,
    STATIC_NUMERIC_COLUMNS,
    STATIC_STRING_COLUMNS,
)
from riskmart.plans.splitting_sql import SPLIT_EXPR

_STATIC_WITH_SPLIT = f"(SELECT *, {SPLIT_EXPR} AS split FROM case_static)"


def _unpivot_categories_sql(table: str, id_columns: str = "case_id") -> str:
    string_columns = ", ".join(STATIC_STRING_COLUMNS)
    return f"""(
        FROM (SELECT {id_columns}, {string_columns} FROM {table})
        UNPIVOT INCLUDE NULLS (category FOR feature IN ({string_columns}))
    )"""


def _finite_float_sql(expr: str) -> str:
    return f"CASE WHEN isfinite(try_cast({expr} AS FLOAT)) THEN try_cast({expr} AS FLOAT) END"


# An all-null column represents a column that was dropped from the mart.
ENCODED_CATEGORICAL_EXPRS = ", ".join(
    f"CASE WHEN count({column}) OVER () > 0 THEN {encoded_expr} END AS {column}"
    for column, encoded_expr in [
        *(
            (
                name,
                f"(dense_rank() OVER (ORDER BY coalesce({name}, '__MISSING__')) - 1)::INT",
            )
            for name in STATIC_STRING_COLUMNS
        ),
        *(
            (name, f"coalesce({name}, false)::TINYINT")
            for name in STATIC_BOOLEAN_COLUMNS
        ),
    ]
)

CATEGORY_CODES = f"""
SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
       count(*) AS row_count
FROM (
    SELECT feature, coalesce(cells.category, '__MISSING__') AS category
    FROM {_unpivot_categories_sql(f"({marts_sql.STATIC_FEATURES})")} AS cells
    QUALIFY count(cells.category) OVER (PARTITION BY feature) > 0
)
GROUP BY feature, category
"""

_FLOAT_EXPRS = ", ".join(
    f"{_finite_float_sql(c)} AS {c}"
    for c in ["week_num", *CALENDAR_COLUMNS, *STATIC_NUMERIC_COLUMNS]
)
_FLOAT_BLOCK_EXPRS = ", ".join(
    f"[{_finite_float_sql('x')} FOR x IN {name}_block] AS {name}_block"
    for name in marts_sql.FINAL_BLOCKS
)
TRAINING_MATRIX = f"""
SELECT * REPLACE ({_FLOAT_EXPRS}, {ENCODED_CATEGORICAL_EXPRS}, {_FLOAT_BLOCK_EXPRS})
FROM ({marts_sql.FEATURE_MART})
"""

COERCE_NUMERIC_TEXT = r"""
SELECT case_id,
       CASE WHEN regexp_full_match(stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(stripped AS DOUBLE))
            THEN try_cast(stripped AS DOUBLE) END AS years_employed,
       stripped IS NOT NULL AND years_employed IS NULL AS unparsable
FROM (
    SELECT case_id, trim(yearsemployed_125t, ' ' || chr(9) || chr(10) || chr(13)) AS stripped
    FROM case_static
)
"""

_IMPUTED_NUMERICS = f"""
SELECT *, median(known) FILTER (split = 'train') OVER (PARTITION BY feature) AS middle,
       coalesce(known, middle) AS filled
FROM (
    SELECT case_id, split, feature, CASE WHEN isfinite(cell) THEN cell END AS known
    FROM (SELECT case_id, split, COLUMNS({STATIC_NUMERIC_COLUMNS})::DOUBLE FROM {_STATIC_WITH_SPLIT})
    UNPIVOT INCLUDE NULLS (cell FOR feature IN ({", ".join(STATIC_NUMERIC_COLUMNS)}))
)
"""

NUMERIC_FILL_STATS = f"""
SELECT feature, count(known) AS value_count, max(middle) AS median_value,
       CASE WHEN min(filled) = max(filled) THEN 0 ELSE stddev_pop(filled) END AS std_value
FROM (SELECT unnest({STATIC_NUMERIC_COLUMNS}) AS feature)
LEFT JOIN (SELECT * FROM ({_IMPUTED_NUMERICS}) WHERE split = 'train') USING (feature)
GROUP BY feature
"""

_SCALED_EXPRS = ", ".join(
    f"max(filled / coalesce(nullif(std_value, 0), 1)) FILTER (feature = '{c}') AS {c}"
    for c in STATIC_NUMERIC_COLUMNS
)
IMPUTE_AND_SCALE = f"""
SELECT case_id, split, {_SCALED_EXPRS}
FROM ({_IMPUTED_NUMERICS}) JOIN ({NUMERIC_FILL_STATS}) USING (feature)
GROUP BY case_id, split
"""

_IMPUTED_CATEGORIES = f"""
WITH cells AS {_unpivot_categories_sql(_STATIC_WITH_SPLIT, "case_id, split")},
commonest AS (
    SELECT feature, category AS top_category FROM cells
    WHERE split = 'train' AND category IS NOT NULL GROUP BY feature, category
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1
)
SELECT * REPLACE (coalesce(category, top_category) AS category)
FROM cells JOIN commonest USING (feature)
"""

CATEGORY_FREQUENCIES = f"""
SELECT feature, category, count(*) AS row_count, category = top_category AS is_mode,
       count(*) < 50 AS is_rare
FROM ({_IMPUTED_CATEGORIES}) WHERE split = 'train' GROUP BY feature, category, top_category
"""

ONEHOT_ENCODE = f"""
WITH slots AS (
    SELECT feature, category, (dense_rank() OVER (
        ORDER BY list_position({STATIC_STRING_COLUMNS}, feature), is_rare,
                 CASE WHEN NOT is_rare THEN category END
    ) - 1)::INT AS slot
    FROM ({CATEGORY_FREQUENCIES})
)
SELECT case_id, split, (SELECT count(DISTINCT slot)::INT FROM slots) AS slot_count,
       coalesce(active, []) AS active_slots
FROM {_STATIC_WITH_SPLIT} LEFT JOIN (
    SELECT case_id, list(slot ORDER BY slot) AS active
    FROM ({_IMPUTED_CATEGORIES}) JOIN slots USING (feature, category) GROUP BY case_id
) USING (case_id)
"""
