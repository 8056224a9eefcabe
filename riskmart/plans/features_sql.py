"""Reference DuckDB SQL for the feature block jobs, used by the tests to verify their output."""

from riskmart.operators.blocks import (
    BUREAU_A1_LIGHT_MEASURES,
    BUREAU_A1_MEASURES,
    BUREAU_A2_MEASURES,
)


def _max_sql(column: str) -> str:
    return f"coalesce(max({column}) FILTER (NOT isnan({column})), max({column}))"


def _sum_sql(column: str) -> str:
    return f"coalesce(sum({column}), 0)"


def _rollup_with_file_means_sql(
    table: str, prefix: str, measures: tuple[str, ...]
) -> str:
    max_sum_exprs = ", ".join(
        f"{_max_sql(m)} AS {m}_max, {_sum_sql(m)} AS {m}_sum" for m in measures
    )
    mean_exprs = ", ".join(f"avg({m}) AS {m}" for m in measures)
    feature_exprs = ", ".join(
        f"{m}_max AS {prefix}_{m}_max, {m} AS {prefix}_{m}_mean, {m}_sum AS {prefix}_{m}_sum"
        for m in measures
    )
    return f"""
    SELECT case_id, records AS {prefix}_record_count, {feature_exprs}
    FROM (SELECT case_id, count(*) AS records, {max_sum_exprs} FROM {table} GROUP BY case_id)
    JOIN (
        SELECT case_id, {mean_exprs}
        FROM (SELECT case_id, {mean_exprs} FROM {table} GROUP BY case_id, chunk_no)
        GROUP BY case_id
    ) USING (case_id)
    """


BASE_FEATURES = """
SELECT case_id, week_num, target,
       year(decided)::INT AS decision_year,
       month(decided)::INT AS decision_month,
       isodow(decided)::INT AS decision_weekday
FROM (
    SELECT *, CASE WHEN regexp_full_match(date_decision, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND date_decision >= '0001'
                   THEN try_cast(date_decision AS DATE) END AS decided
    FROM case_base
)
"""

PERSON_FEATURES = f"""
SELECT * FROM (
    SELECT case_id, count(*) AS person1_record_count,
           avg(mainoccupationinc_384a) AS person1_income_mean,
           {_max_sql("mainoccupationinc_384a")} AS person1_income_max,
           min(mainoccupationinc_384a) AS person1_income_min,
           {_max_sql("childnum_185l")} AS person1_childnum_max
    FROM person_1 GROUP BY case_id
) LEFT JOIN (
    SELECT case_id, count(*) AS person2_record_count,
           max(num_group1) AS person2_num_group1_max,
           max(num_group2) AS person2_num_group2_max
    FROM person_2 GROUP BY case_id
) USING (case_id)
"""

APPLPREV_FEATURES = f"""
SELECT case_id, count(*) AS applprev_count,
       avg(credamount_590a) AS applprev_credamount_mean,
       {_max_sql("credamount_590a")} AS applprev_credamount_max,
       avg(annuity_853a) AS applprev_annuity_mean,
       {_max_sql("annuity_853a")} AS applprev_annuity_max,
       avg(currdebt_94a) AS applprev_currdebt_mean,
       avg(outstandingdebt_522a) AS applprev_outstanding_mean,
       {_max_sql("actualdpd_943p")} AS applprev_max_dpd,
       avg(tenor_203l) AS applprev_tenor_mean,
       {_max_sql("pmtnum_8l")} AS applprev_pmtnum_max
FROM applprev_1 GROUP BY case_id
"""

BUREAU_B_FEATURES = f"""
SELECT * REPLACE (
    coalesce(bureau_b1_count, 0) AS bureau_b1_count,
    coalesce(bureau_b2_payment_record_count, 0) AS bureau_b2_payment_record_count,
    coalesce(bureau_b2_num_group1_max, 0) AS bureau_b2_num_group1_max,
    coalesce(bureau_b2_num_group2_max, 0) AS bureau_b2_num_group2_max
)
FROM (
    SELECT case_id, count(*) AS bureau_b1_count,
           {_max_sql("dpd_550p")} AS bureau_b1_dpd_550_max, avg(dpd_550p) AS bureau_b1_dpd_550_mean,
           {_max_sql("dpd_733p")} AS bureau_b1_dpd_733_max, avg(dpd_733p) AS bureau_b1_dpd_733_mean,
           {_max_sql("dpdmax_851p")} AS bureau_b1_dpdmax_max, avg(dpdmax_851p) AS bureau_b1_dpdmax_mean,
           {_max_sql("debtpastduevalue_732a")} AS bureau_b1_debtpastdue_max,
           {_sum_sql("debtpastduevalue_732a")} AS bureau_b1_debtpastdue_sum,
           {_max_sql("debtvalue_227a")} AS bureau_b1_debtvalue_max,
           {_sum_sql("debtvalue_227a")} AS bureau_b1_debtvalue_sum,
           {_max_sql("overdueamountmax_950a")} AS bureau_b1_overdueamountmax_max,
           {_max_sql("maxdebtpduevalodued_3940955a")} AS bureau_b1_maxdebtpastdue_max,
           {_max_sql("credlmt_1052a")} AS bureau_b1_credlmt_1052_max,
           {_max_sql("credlmt_228a")} AS bureau_b1_credlmt_228_max,
           {_sum_sql("totalamount_503a")} AS bureau_b1_totalamount_503_sum,
           {_sum_sql("totalamount_881a")} AS bureau_b1_totalamount_881_sum,
           {_max_sql("numberofinstls_810l")} AS bureau_b1_numberofinstls_max,
           {_max_sql("pmtnumpending_403l")} AS bureau_b1_pmtnumpending_max
    FROM bureau_b_1 GROUP BY case_id
) FULL JOIN (
    SELECT case_id, count(*) AS bureau_b2_payment_record_count,
           {_max_sql("pmts_dpdvalue_108p")} AS bureau_b2_payment_dpd_max,
           avg(pmts_dpdvalue_108p) AS bureau_b2_payment_dpd_mean,
           {_max_sql("pmts_pmtsoverdue_635a")} AS bureau_b2_payment_overdue_max,
           {_sum_sql("pmts_pmtsoverdue_635a")} AS bureau_b2_payment_overdue_sum,
           max(num_group1) AS bureau_b2_num_group1_max,
           max(num_group2) AS bureau_b2_num_group2_max
    FROM bureau_b_2 GROUP BY case_id
) USING (case_id)
"""

BUREAU_A1_BLOCK = _rollup_with_file_means_sql(
    "bureau_a_1", "bureau_a1", BUREAU_A1_MEASURES
)

_A1_PACKED = ", ".join(
    f"[bureau_a1_{m}_max, bureau_a1_{m}_mean, bureau_a1_{m}_sum] AS bureau_a1_{m}"
    for m in BUREAU_A1_MEASURES
)
BUREAU_A1_FEATURES = f"""
SELECT case_id, bureau_a1_record_count, {_A1_PACKED} FROM ({BUREAU_A1_BLOCK})
"""

_A1_PER_FILE = ", ".join(
    f"[{_max_sql(m)}, avg({m}), {_sum_sql(m)}] AS bureau_a1_{m}"
    for m in BUREAU_A1_MEASURES
)
BUREAU_A1_FILE_FEATURES = f"""
SELECT case_id, chunk_no, count(*) AS bureau_a1_record_count, {_A1_PER_FILE}
FROM bureau_a_1 GROUP BY case_id, chunk_no
"""

_A1_MEANS = ", ".join(f"avg({m}) AS bureau_a1_{m}_mean" for m in BUREAU_A1_MEASURES)
BUREAU_A1_WEIGHTED_MEANS = f"""
SELECT case_id, count(DISTINCT chunk_no) AS chunk_count, {_A1_MEANS}
FROM bureau_a_1 GROUP BY case_id
"""

_A1_LIGHT = ", ".join(
    f"{_max_sql(m)} AS bureau_a1_light_{m}_max, {_sum_sql(m)} AS bureau_a1_light_{m}_sum"
    for m in BUREAU_A1_LIGHT_MEASURES
)
BUREAU_A1_LIGHT_FEATURES = f"""
SELECT case_id, count(*) AS bureau_a1_light_record_count, {_A1_LIGHT}
FROM bureau_a_1 GROUP BY case_id
"""

BUREAU_A2_LIGHT_FEATURES = _rollup_with_file_means_sql(
    "bureau_a_2", "bureau_a2_light", BUREAU_A2_MEASURES
)
