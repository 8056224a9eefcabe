"""Reference DuckDB SQL for the mart jobs, used by the tests to verify their output."""

from riskmart.operators import blocks
from riskmart.plans import features_sql

# SQL needs a fixed schema, so the static columns are listed here. The jobs infer them from input.
STATIC_NUMERIC_COLUMNS = """
    avgdpdtolclosure24_3658938p numrejects9m_859l loanamount_101a instalment_102a
    declaredincome_103a currentdebt_104a downpayment_105a interestrate_106l debttoincome_107l
    maxdpd12m_108p maxdpd24m_109p numpaidinstls_110l balancechange_111a numdeferrals_112l
    lastrejectamount_113a cardturnover_114a legacylimit_115a sharepaidlate_116l
    numactiveloans_117l numqueries30d_118l monthsasclient_119l
""".split()
STATIC_STRING_COLUMNS = """
    inittransactioncode_186l producttype_120l channel_121l district_122m rejectreason_123m
    dealer_124m yearsemployed_125t campaign_126m lastapproval_127d
""".split()
STATIC_BOOLEAN_COLUMNS = ["isrepeatclient_128l", "hasdebitcard_129l", "isstaff_130l"]
CALENDAR_COLUMNS = ["decision_year", "decision_month", "decision_weekday"]

_BLOCKS = {
    block.name: (block, query)
    for block, query in [
        (blocks.PERSON, features_sql.PERSON_FEATURES),
        (blocks.APPLPREV, features_sql.APPLPREV_FEATURES),
        (blocks.BUREAU_B, features_sql.BUREAU_B_FEATURES),
        (blocks.BUREAU_A1, features_sql.BUREAU_A1_BLOCK),
        (blocks.BUREAU_A1_LIGHT, features_sql.BUREAU_A1_LIGHT_FEATURES),
        (blocks.BUREAU_A2_LIGHT, features_sql.BUREAU_A2_LIGHT_FEATURES),
    ]
}
FINAL_BLOCKS = ("person", "applprev", "bureau_b", "bureau_a1_light", "bureau_a2_light")


def _null_if_sparse_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN 20 * count({c}) OVER () >= count(*) OVER () THEN {c} END AS {c}"
        for c in columns
    )


def _fill_nulls_sql(column: str) -> str:
    preserve_nulls = column.startswith(("person1_income", "person1_childnum"))
    return column if preserve_nulls else f"coalesce({column}, 0)"


def packed_blocks_sql(*names: str) -> str:
    """Build SELECT expressions that pack each named block into a zero-filled array."""
    return ", ".join(
        f"[{', '.join(map(_fill_nulls_sql, sorted(_BLOCKS[name][0].columns)))}]::DOUBLE[] AS {name}_block"
        for name in names
    )


def _flat_blocks_sql(*names: str) -> str:
    return ", ".join(
        f"{_fill_nulls_sql(c)} AS {c}"
        for name in names
        for c in _BLOCKS[name][0].columns
    )


def _mart_sql(build_projection, *names: str) -> str:
    joins = " ".join(
        f"LEFT JOIN ({_BLOCKS[name][1]}) USING (case_id)" for name in names
    )
    return f"SELECT cases.*, {build_projection(*names)} FROM ({STATIC_FEATURES}) AS cases {joins}"


CASES_WITH_STATIC = f"""
SELECT * EXCLUDE (chunk_no)
FROM ({features_sql.BASE_FEATURES}) LEFT JOIN case_static USING (case_id)
"""

STATIC_FEATURES = f"""
SELECT case_id, {_null_if_sparse_sql("week_num")}, target,
       {_null_if_sparse_sql(*CALENDAR_COLUMNS, *STATIC_NUMERIC_COLUMNS, *STATIC_STRING_COLUMNS, *STATIC_BOOLEAN_COLUMNS)}
FROM ({CASES_WITH_STATIC})
"""

MERGE_PERSON = _mart_sql(_flat_blocks_sql, "person")
MERGE_APPLPREV = _mart_sql(_flat_blocks_sql, "person", "applprev")
MERGE_BUREAU_B = _mart_sql(packed_blocks_sql, "person", "applprev", "bureau_b")
MERGE_BUREAU_A1 = _mart_sql(
    packed_blocks_sql, "person", "applprev", "bureau_b", "bureau_a1"
)
MERGE_BUREAU_A1_LIGHT = _mart_sql(
    packed_blocks_sql, "person", "applprev", "bureau_b", "bureau_a1_light"
)
FEATURE_MART = _mart_sql(packed_blocks_sql, *FINAL_BLOCKS)
FLAT_FEATURE_MART = _mart_sql(_flat_blocks_sql, *FINAL_BLOCKS)

_BLOCK_CASES = {
    "static": "case_static",
    "person": "person_1",
    "applprev": "applprev_1",
    "bureau_b": "(SELECT case_id FROM bureau_b_1 UNION SELECT case_id FROM bureau_b_2)",
    "bureau_a1_light": "bureau_a_1",
    "bureau_a2_light": "bureau_a_2",
}
MART_ROW_AUDIT = " UNION ALL ".join(f"""
    SELECT {stage} AS stage, '{name}' AS block, count(b.case_id) AS block_rows,
           (SELECT count(*) FROM case_base) AS rows_before, count(c.case_id) AS rows_after,
           count(*) FILTER (b.case_id = c.case_id) AS matched_cases,
           count(*) FILTER (b.case_id IS NULL) AS unmatched_cases,
           count(*) FILTER (c.case_id IS NULL) AS orphan_cases
    FROM case_base AS c
    FULL JOIN (SELECT DISTINCT case_id FROM {source}) AS b ON b.case_id = c.case_id
    """ for stage, (name, source) in enumerate(_BLOCK_CASES.items(), start=1))
