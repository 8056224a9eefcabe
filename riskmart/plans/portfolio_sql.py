"""Reference DuckDB SQL for the portfolio jobs, used by the tests to verify their output."""

from riskmart.plans.evaluation_sql import risk_band_sql, evaluation_report_sql
from riskmart.plans.marts_sql import (
    CALENDAR_COLUMNS,
    FLAT_FEATURE_MART,
    STATIC_BOOLEAN_COLUMNS,
    STATIC_STRING_COLUMNS,
)
from riskmart.plans.preparation_sql import ENCODED_CATEGORICAL_EXPRS
from riskmart.plans.serving_sql import tree_scores_sql

_UNPIVOTED_FEATURES = f"""
SELECT * FROM (
    UNPIVOT (
        SELECT case_id AS id, COLUMNS(* EXCLUDE (case_id, target))::DOUBLE
        FROM (SELECT * REPLACE ({ENCODED_CATEGORICAL_EXPRS}) FROM ({FLAT_FEATURE_MART}))
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE number
) WHERE isfinite(number)
"""

_SCORES_CTE = f"""
WITH scores AS MATERIALIZED (
    SELECT case_id, week_num, target AS label, model_name, score, {risk_band_sql("score")} AS risk_band
    FROM case_base JOIN ({tree_scores_sql("model_store", _UNPIVOTED_FEATURES)}) ON id = case_id
)
"""

SCORE_PORTFOLIO = f"""
{_SCORES_CTE}
SELECT case_id, score AS default_probability, risk_band FROM scores WHERE model_name = 'final_v01'
"""

BACKTEST_STORED_MODELS = _SCORES_CTE + evaluation_report_sql("scores")

BAND_MIGRATION = f"""
{_SCORES_CTE}
SELECT older.model_name AS old_model, older.risk_band AS old_band, served.risk_band AS new_band,
       count(*) AS cases, sum(served.label)::BIGINT AS "defaults", avg(served.label) AS default_rate
FROM scores AS older JOIN scores AS served USING (case_id)
WHERE served.model_name = 'final_v01' AND older.model_name <> 'final_v01'
GROUP BY ALL
"""

_CATEGORICAL_COLUMNS = ", ".join([*STATIC_STRING_COLUMNS, *STATIC_BOOLEAN_COLUMNS])

MONITOR_DRIFT = f"""
WITH mart AS MATERIALIZED (
    SELECT * EXCLUDE (case_id, target, risk_band, {", ".join(CALENDAR_COLUMNS)})
    FROM ({FLAT_FEATURE_MART}) JOIN ({SCORE_PORTFOLIO}) USING (case_id)
), written AS (
    SELECT feature FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM mart) ON COLUMNS(*) INTO NAME feature VALUE filled
    ) WHERE filled > 0 OR feature LIKE 'person%'
), numbers AS MATERIALIZED (
    SELECT feature, week_num, if(isfinite(x), x, NULL) AS value
    FROM (
        SELECT week_num, TRY_CAST(COLUMNS(* EXCLUDE (week_num, {_CATEGORICAL_COLUMNS})) AS FLOAT) FROM mart
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (week_num))))
), deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted
        FROM numbers WHERE week_num < 52 AND value IS NOT NULL GROUP BY feature
    )
), binned AS MATERIALIZED (
    SELECT feature, week_num,
           if(value IS NULL, 'missing', coalesce(len([c FOR c IN cuts IF c < value]), 0)::TEXT)
               AS bin
    FROM numbers LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT feature, week_num,
           CASE WHEN value IS NULL THEN 'missing'
                WHEN count(*) FILTER (week_num < 52) OVER (PARTITION BY feature, value) >= 50
                THEN '=' || value ELSE 'other' END
    FROM (SELECT week_num, COLUMNS({[*STATIC_STRING_COLUMNS, *STATIC_BOOLEAN_COLUMNS]})::TEXT FROM mart)
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({_CATEGORICAL_COLUMNS}))
), shares AS (
    SELECT feature, week_num, bin, coalesce(n, 0) AS n,
           greatest(n / sum(n) OVER week, 0.0001) AS w,
           if(sum(m) OVER week > 0, greatest(m / sum(m) OVER week, 0.0001), NULL) AS b
    FROM (SELECT feature, bin, count(*) FILTER (week_num < 52) AS m FROM binned GROUP BY ALL)
    CROSS JOIN (SELECT DISTINCT week_num FROM mart WHERE week_num >= 52)
    LEFT JOIN (SELECT *, count(*) AS n FROM binned GROUP BY ALL) USING (feature, bin, week_num)
    WINDOW week AS (PARTITION BY feature, week_num)
)
SELECT feature, week_num, sum(n)::BIGINT AS cases,
       sum(if(bin = 'missing', n, 0))::BIGINT AS missing_cases, sum((w - b) * ln(w / b)) AS psi
FROM shares JOIN written USING (feature) GROUP BY ALL
"""
