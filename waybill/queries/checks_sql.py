"""DuckDB reference queries for the data quality checks."""

from waybill.queries.dataset_sql import EPOCH, RUN_TIME


def _column_check_sql(
    column: str, check_name: str, aggregate: str, condition: str, where: str = "true"
) -> str:
    return f"""
    SELECT '{column}' AS column_name, '{check_name}' AS check_name,
           coalesce({aggregate}, 0)::BIGINT AS result, result {condition} AS is_ok
    FROM staff WHERE {where}"""


COLUMN_CHECKS = " UNION ALL ".join(
    [
        _column_check_sql("id", "null_check", "count(*) - count(id)", "= 0"),
        _column_check_sql(
            "id", "unique_check", "count(id) - count(DISTINCT id)", "= 0"
        ),
        _column_check_sql(
            "first_name", "distinct_check", "count(DISTINCT first_name)", "> 10"
        ),
        _column_check_sql(
            "dep_id",
            "distinct_check",
            "count(DISTINCT dep_id)",
            "BETWEEN 58.5 AND 71.5",
        ),
        _column_check_sql("dep_id", "min", "min(dep_id)", ">= 1"),
        _column_check_sql("salary", "min", "min(salary)", ">= 0"),
        _column_check_sql("salary", "max", "max(salary)", "< 150000"),
        _column_check_sql(
            "salary", "null_check", "count(*) - count(salary)", "<= 0", "dep_id IS NULL"
        ),
    ]
)


def _row_rule_sql(name: str, predicate: str, source: str = "target_daily") -> str:
    return f"""
    SELECT '{name}' AS rule_name, count(*) AS checked_cnt,
           count(*) FILTER (({predicate}) IS NOT TRUE) AS failed_cnt,
           checked_cnt > 0 AND failed_cnt = 0 AS is_ok
    FROM {source}"""


TABLE_RULES = " UNION ALL ".join(
    [
        _row_rule_sql("id_known", f"id > {EPOCH}"),
        _row_rule_sql("key_matches_id", "wf_key = strftime(id, '%Y-%m-%d')"),
        _row_rule_sql("loaded_after_event", "insert_time >= id"),
        _row_rule_sql(
            "april_not_negative",
            "value >= 0",
            "target_daily WHERE strftime(id, '%Y-%m') = '2024-04'",
        ),
        _row_rule_sql("salary_not_negative", "salary >= 0", "staff"),
        "SELECT 'has_1000_rows', count(*), NULL, count(*) >= 1000 FROM target_daily",
        "SELECT 'total_positive', count(*), NULL, (sum(value) > 0) IS TRUE FROM target_daily",
    ]
)

TRUTHY_PROBES = f"""
SELECT probe, CASE WHEN truthy THEN 'ok' WHEN NOT truthy THEN 'falsy' ELSE 'no_row' END AS reason,
       coalesce(truthy, false) AS is_ok
FROM (SELECT 'filled' AS probe, count(*) > 0 AND max(wf_key) <> '' AS truthy FROM target_keyed
      UNION ALL SELECT 'no_default_ids', count(*) = 0 FROM target_keyed WHERE id = 0
      UNION ALL SELECT 'least_value', coalesce(min(value) <> '', false) FROM target_keyed
      UNION ALL SELECT 'future_max', coalesce(max(wf_id) <> 0, false)
                FROM target_keyed WHERE insert_time > {RUN_TIME}
      UNION ALL SELECT 'future_first', max(wf_id) <> 0
                FROM target_keyed WHERE insert_time > {RUN_TIME})
"""

VALUE_CHECKS = """
SELECT 'mean_value' AS check_name, avg(value) AS actual_number, NULL::VARCHAR AS actual_text,
       coalesce(avg(value) BETWEEN 810 AND 990, false) AS is_ok
FROM target_daily
UNION ALL
SELECT 'key_count', count(DISTINCT wf_key), NULL, count(DISTINCT wf_key) BETWEEN 114.95 AND 127.05
FROM target_daily
UNION ALL
SELECT 'least_value', min(value), NULL, coalesce(min(value) = 0, false) FROM target_daily
UNION ALL
SELECT 'last_key', NULL, max(wf_key), coalesce(max(wf_key) = '2024-04-30', false) FROM target_daily
"""

THRESHOLD_CHECKS = """
SELECT check_name, result::DOUBLE AS result, low::DOUBLE AS min_bound, high::DOUBLE AS max_bound,
       coalesce(result BETWEEN low AND high, false) AS is_ok
FROM (SELECT 'mean_value' AS check_name, avg(value) AS result, 500 AS low, 1500 AS high
      FROM target_daily
      UNION ALL SELECT 'max_value', max(value), 0, 10000 FROM target_daily
      UNION ALL
      SELECT 'keyed_deliveries', (SELECT count(DISTINCT wf_id) FROM target_keyed),
             count(DISTINCT wf_id) FILTER (type = 'CH_IN'),
             count(DISTINCT wf_id) FILTER (type = 'GP_OUT')
      FROM control_log WHERE wf_name = 'tb_tmp3'
      UNION ALL
      SELECT 'daily_rows', (SELECT count(*) FROM target_daily), 0, sum(cnt)
      FROM control_log WHERE wf_name = 'tb_tmp2' AND type = 'GP_OUT')
"""

WEEK_OVER_WEEK = """
WITH two_days AS (
    SELECT value, id::DATE = DATE '2024-04-30' AS now, id::DATE = DATE '2024-04-23' AS past
    FROM target_daily
), metrics AS (
    SELECT 'row_cnt' AS metric, count(*) FILTER (now) AS a, count(*) FILTER (past) AS b
    FROM two_days
    UNION ALL SELECT 'sum_value', sum(value) FILTER (now), sum(value) FILTER (past) FROM two_days
    UNION ALL SELECT 'max_value', max(value) FILTER (now), max(value) FILTER (past) FROM two_days)
SELECT metric, formula, coalesce(a, 0)::BIGINT AS current_value,
       coalesce(b, 0)::BIGINT AS past_value,
       CASE WHEN current_value = 0 OR past_value = 0 THEN NULL
            WHEN formula = 'max_over_min' THEN greatest(a, b) / least(a, b)
            ELSE abs(a - b) / b END AS ratio,
       coalesce(ratio < CASE formula WHEN 'max_over_min' THEN 1.5 ELSE 0.25 END, true) AS is_ok
FROM (SELECT *, unnest(['max_over_min', 'relative_diff']) AS formula FROM metrics)
"""

VOLUME_HISTORY = """
WITH daily AS (
    SELECT target, insert_time::DATE AS load_date, count(*) AS n
    FROM (SELECT 'target_latest' AS target, insert_time FROM target_latest
          UNION ALL SELECT 'target_daily', insert_time FROM target_daily
          UNION ALL SELECT 'target_keyed', insert_time FROM target_keyed)
    GROUP BY ALL)
SELECT target, load_date, coalesce(n, 0) AS current_cnt, coalesce(earlier, 0) AS past_cnt,
       greatest(current_cnt, past_cnt) / nullif(least(current_cnt, past_cnt), 0) AS ratio,
       coalesce(ratio < 1.5, false) AS is_ok
FROM daily
FULL JOIN (SELECT target, load_date + 7 AS load_date, n AS earlier FROM daily)
USING (target, load_date)
JOIN (SELECT target, max(load_date) AS last_date FROM daily GROUP BY target) USING (target)
WHERE load_date <= last_date
"""

INSERT_VERDICTS = """
SELECT * EXCLUDE (whole),
       CASE WHEN pet_id IS NULL THEN 'null_key' WHEN NOT whole THEN 'null_column'
            WHEN pet_id IN (SELECT pet_id FROM pets) THEN 'key_exists'
            WHEN count(*) FILTER (whole) OVER (PARTITION BY pet_id) > 1 THEN 'duplicate_key'
            ELSE 'ok' END AS verdict
FROM (SELECT *, (name || pet_type || birth_date || owner) IS NOT NULL AS whole FROM pet_feed)
"""

CHOSEN_BRANCH = """
WITH replaced AS (
    SELECT 'replace' AS branch, wf_key, count(*) AS row_cnt FROM target_keyed
    WHERE wf_key IN (SELECT wf_key FROM envelopes WHERE wf_name = 'tb_tmp3') GROUP BY wf_key)
SELECT * FROM replaced
UNION ALL
SELECT 'append', wf_key, count(*) FROM envelopes
WHERE wf_name = 'tb_tmp3' AND NOT EXISTS (SELECT * FROM replaced) GROUP BY wf_key
"""


def _partition_rule_sql(
    name: str, aggregate: str, condition: str, where: str = "true"
) -> str:
    filter_clause = f"FILTER (id > {EPOCH} AND {where})"
    return f"""
    SELECT wf_key, '{name}' AS rule_name, count(*) {filter_clause} AS checked_cnt,
           try_cast({aggregate} {filter_clause} AS BIGINT) AS measured,
           checked_cnt > 0 AND {aggregate} {filter_clause} {condition} AS is_ok
    FROM target_daily GROUP BY wf_key"""


PARTITION_RULES = " UNION ALL ".join(
    [
        _partition_rule_sql("enough_rows", "count(*)", ">= 20"),
        _partition_rule_sql(
            "morning_total", "sum(value)", ">= 10000", "id::TIME < TIME '12:00:00'"
        ),
        _partition_rule_sql(
            "no_outlier", "max(value)", "<= 20000", "wf_key = id::DATE::VARCHAR"
        ),
    ]
)
