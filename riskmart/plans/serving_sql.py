"""DuckDB reference queries that define the expected output of the serving jobs in tests."""

from riskmart.plans.evaluation_sql import risk_band_sql

_SERVED_MODEL = "(SELECT * FROM model_store WHERE model_name = 'final_v01')"
_SERVED_FEATURE_NAMES = f"(SELECT feature_names FROM {_SERVED_MODEL})"

# DuckDB's JSON parser accepts NaN, infinities and trailing commas, so reject them with a regex.
_PARSED_REQUESTS = r"""
WITH distinct_requests AS (
    SELECT request_id, received_at, payload, count(*) AS deliveries,
           coalesce(json_valid(payload) AND NOT regexp_matches(
               regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'
           ), false) AS is_json
    FROM scoring_requests GROUP BY request_id, received_at, payload
),
feature_objects AS (
    SELECT request_id, arg_max(member.value, member.id) AS features
    FROM distinct_requests, json_each(CASE WHEN is_json THEN payload ELSE '{}' END) AS member
    WHERE member.key = 'features'
    GROUP BY request_id HAVING arg_max(member.type, member.id) = 'OBJECT'
),
sent AS (
    SELECT request_id, member.key AS feature, member.value ->> '$' AS written,
           CASE WHEN regexp_full_match(written, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(written AS DOUBLE))
                THEN try_cast(written AS DOUBLE) END AS number
    FROM feature_objects, json_each(features) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
)
SELECT request_id, received_at, deliveries,
       CASE WHEN NOT is_json THEN 'bad_json' WHEN features IS NULL THEN 'no_features'
            WHEN has_junk THEN 'bad_value' ELSE 'ok' END AS status,
       coalesce(names, []) AS sent_names, numbers AS sent_numbers,
       CASE WHEN status = 'ok' THEN len(sent_names)::INT END AS features_received
FROM distinct_requests LEFT JOIN feature_objects USING (request_id) LEFT JOIN (
    SELECT request_id, bool_or(number IS NULL) AS has_junk,
           list(feature ORDER BY feature) AS names, list(number ORDER BY feature) AS numbers
    FROM sent GROUP BY request_id
) USING (request_id)
"""

_VALID_REQUESTS = f"(SELECT * FROM ({_PARSED_REQUESTS}) WHERE status = 'ok')"


def tree_scores_sql(models_table: str, features_query: str) -> str:
    """Build a query for each ID's probability under each model from (id, feature, number) rows."""
    return f"""
    WITH RECURSIVE cells AS MATERIALIZED ({features_query}),
    nodes AS (
        SELECT model_name, tree_no, generate_subscripts(tree, 1) - 1 AS node_no,
               unnest(tree, recursive := true)
        FROM (
            SELECT model_name, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree
            FROM {models_table}
        )
    ),
    visits AS (
        SELECT id, unnest(
            (SELECT list({{'model_name': model_name, 'tree_no': tree_no, 'node_no': node_no}})
             FROM nodes WHERE node_no = 0), recursive := true)
        FROM (SELECT DISTINCT id FROM cells)
        UNION ALL
        SELECT id, model_name, tree_no,
               CASE WHEN number IS NULL THEN missing_node
                    WHEN number < threshold THEN yes_node ELSE no_node END
        FROM visits JOIN nodes USING (model_name, tree_no, node_no)
        LEFT JOIN cells USING (id, feature)
        WHERE leaf_value IS NULL
    )
    SELECT id, model_name, 1 / (1 + exp(-base_margin - sum(leaf_value))) AS score
    FROM visits JOIN nodes USING (model_name, tree_no, node_no)
    JOIN (SELECT model_name, base_margin FROM {models_table}) USING (model_name)
    GROUP BY id, model_name, base_margin
    """


VALIDATE_REQUESTS = f"SELECT request_id, deliveries, status, features_received FROM ({_PARSED_REQUESTS})"

ALIGN_REQUEST_FEATURES = f"""
SELECT request_id,
       [coalesce(sent_numbers[list_position(sent_names, n)], 0) FOR n IN known] AS feature_values,
       features_received, len(list_intersect(sent_names, known))::INT AS features_known
FROM (SELECT *, {_SERVED_FEATURE_NAMES} AS known FROM {_VALID_REQUESTS})
"""

REQUEST_FEATURE_COVERAGE = f"""
WITH accepted AS {_VALID_REQUESTS}
SELECT feature, known IS NOT NULL AS is_known, count(request_id) AS requests_sent,
       count(request_id) / nullif((SELECT count(*) FROM accepted), 0) AS share_sent
FROM (SELECT request_id, unnest(sent_names) AS feature FROM accepted)
FULL JOIN (SELECT unnest(feature_names) AS feature, true AS known FROM {_SERVED_MODEL}) USING (feature)
GROUP BY feature, known
"""

_UNPIVOTED_REQUEST_FEATURES = f"""
SELECT request_id AS id, unnest({_SERVED_FEATURE_NAMES}) AS feature, unnest(feature_values) AS number
FROM ({ALIGN_REQUEST_FEATURES})
"""

SCORE_REQUEST_BATCH = f"""
SELECT request_id, score AS default_probability, {risk_band_sql("score")} AS risk_band,
       features_received, len({_SERVED_FEATURE_NAMES})::INT AS model_features
FROM {_VALID_REQUESTS} JOIN ({tree_scores_sql(_SERVED_MODEL, _UNPIVOTED_REQUEST_FEATURES)}) ON id = request_id
"""

PREDICTION_SUMMARIES = f"""
SELECT request_id, printf('%.2f%%', 100 * default_probability) AS probability_text,
       upper(risk_band) AS band_label, 100 * default_probability AS marker,
       features_received, model_features,
       strftime(received_at, '%d %b %Y %H:%M:%S') AS prediction_time
FROM ({SCORE_REQUEST_BATCH})
JOIN (SELECT DISTINCT request_id, received_at FROM scoring_requests) USING (request_id)
"""
