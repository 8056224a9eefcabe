"""DuckDB reference queries that define the expected output of the hash-split jobs in tests."""

_HASH_BUCKET_EXPR = "(('0x' || md5(case_id::VARCHAR || '#42')[1:7])::BIGINT % 100)::INT"
SPLIT_EXPR = f"CASE WHEN {_HASH_BUCKET_EXPR} < 20 THEN 'valid' ELSE 'train' END"

SPLIT_HASH = f"SELECT case_id, target, {_HASH_BUCKET_EXPR} AS hash_bucket, {SPLIT_EXPR} AS split FROM case_base"

SPLIT_AUDIT = f"""
SELECT week_num, {SPLIT_EXPR} AS split, count(*) AS cases, count(*) FILTER (target = 1) AS defaults,
       avg(target) AS default_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY week_num) AS share_of_week
FROM case_base WHERE week_num IS NOT NULL GROUP BY week_num, split
"""

CLASS_WEIGHTS = f"""
SELECT case_id, target, count(*) OVER (PARTITION BY target) AS class_rows,
       count(*) OVER () / (2 * class_rows) AS balanced_weight,
       CASE WHEN target = 1 THEN (count(*) OVER () - class_rows) / class_rows ELSE 1 END
           AS ratio_weight
FROM case_base WHERE {SPLIT_EXPR} = 'train'
"""
