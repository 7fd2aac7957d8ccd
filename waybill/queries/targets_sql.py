"""DuckDB SQL equivalents of the target and control log reports."""

from waybill.queries.dataset_sql import (
    ALL_ENVELOPES,
    EPOCH,
    IS_LATEST,
    LOG_BY_PACKET,
    LOGGED_COUNTS,
    timestamp_or_null,
    text_field,
    typed_rows_sql,
)


def _summary_sql(target: str, relation: str) -> str:
    aggregates = f"""count(*) AS row_cnt, coalesce(min(wf_id), 0) AS min_id,
        coalesce(max(wf_id), 0) AS max_id, coalesce(min(insert_time), {EPOCH}) AS min_time,
        coalesce(max(insert_time), {EPOCH}) AS max_time"""
    return f"""
    SELECT '{target}' AS target, 'all' AS scope, {aggregates} FROM {relation}
    UNION ALL
    SELECT '{target}', 'now', {aggregates} FROM {relation}
    WHERE insert_time = (SELECT max(insert_time) FROM {relation})"""


_LATEST_ROWS = f"(SELECT * FROM target_latest QUALIFY {IS_LATEST})"

TARGET_SUMMARIES = f"""
{_summary_sql("target_latest", _LATEST_ROWS)}
UNION ALL {_summary_sql("target_daily", "target_daily")}
UNION ALL {_summary_sql("target_keyed", "target_keyed")}
"""

_LATEST_ENTRIES = f"""(
    SELECT wf_id, max(insert_time) AS insert_time FROM control_log
    GROUP BY wf_id, wf_name, wf_key, type, {text_field("wf_key")})"""

LOG_SUMMARY = (
    f"SELECT * EXCLUDE (target) FROM ({_summary_sql('control_log', _LATEST_ENTRIES)})"
)

COMPACTED_TARGET = f"""
SELECT *, count(*) OVER (PARTITION BY id) - 1 AS dropped_cnt FROM target_latest QUALIFY {IS_LATEST}
"""

TARGET_AT_END_OF_MARCH = f"""
SELECT earlier.*, earlier.value <> today.value AS changed_since
FROM (SELECT * FROM target_latest WHERE insert_time <= TIMESTAMP '2024-03-31 23:59:59'
      QUALIFY {IS_LATEST}) earlier
JOIN {_LATEST_ROWS} today ON earlier.id = today.id
"""


def _replace_impact_sql(stream: str, target: str) -> str:
    return f"""(
    WITH batch AS (SELECT DISTINCT * FROM {typed_rows_sql("envelopes", stream)})
    SELECT '{stream}' AS wf_name, wf_key, added_cnt, coalesce(removed, 0) AS removed_cnt,
           coalesce(lost, 0) AS lost_cnt, batch_max_id, stored_max_id,
           coalesce(stored_max_id > batch_max_id, false) AS goes_back
    FROM (SELECT wf_key, count(*) AS added_cnt, max(wf_id) AS batch_max_id FROM batch GROUP BY ALL)
    LEFT JOIN (SELECT wf_key, count(*) AS removed, max(wf_id) AS stored_max_id
               FROM {target} GROUP BY ALL) USING (wf_key)
    LEFT JOIN (SELECT wf_key, count(*) AS lost
               FROM {target} ANTI JOIN batch USING (wf_key, wf_id) GROUP BY ALL) USING (wf_key))"""


REPLACE_IMPACT = f"""
{_replace_impact_sql("tb_tmp2", "target_daily")} UNION ALL {_replace_impact_sql("tb_tmp3", "target_keyed")}
"""

UPSERT_CHANGES = f"""
SELECT id, CASE WHEN o.wf_id IS NULL THEN 'insert' WHEN o.wf_id > n.wf_id THEN 'stale'
                WHEN o.value = n.value THEN 'same' ELSE 'update' END AS change,
       o.wf_id AS old_wf_id, o.value AS old_value, n.wf_id AS new_wf_id, n.value AS new_value
FROM (SELECT * FROM {typed_rows_sql("envelopes", "tb_tmp1")} QUALIFY {IS_LATEST}) n
LEFT JOIN {_LATEST_ROWS} o USING (id)
"""

SENT_AGAINST_LOADED = f"""
SELECT wf_id, wf_name, wf_key AS packet_key, sent_cnt, loaded_cnt,
       CASE WHEN sent_cnt IS NULL THEN 'unannounced' WHEN loaded_cnt IS NULL THEN 'not_loaded'
            WHEN loaded_cnt < sent_cnt THEN 'short' WHEN loaded_cnt > sent_cnt THEN 'surplus'
            ELSE 'ok' END AS status
FROM {LOGGED_COUNTS}
"""

AUDITS_AGAINST_TARGETS = f"""
SELECT wf_name, wf_id, wf_key, loaded_cnt AS audited_cnt, coalesce(n, 0) AS stored_cnt,
       CASE WHEN audited_cnt IS NULL THEN 'unaudited' WHEN audited_cnt = stored_cnt THEN 'ok'
            WHEN stored_cnt = 0 THEN 'gone' WHEN stored_cnt < audited_cnt THEN 'short'
            ELSE 'surplus' END AS status
FROM (SELECT * FROM {LOGGED_COUNTS}
      WHERE loaded_cnt IS NOT NULL AND wf_name IN ('tb_tmp2', 'tb_tmp3'))
FULL JOIN (SELECT 'tb_tmp2' AS wf_name, wf_id, wf_key, count(*) AS n FROM target_daily GROUP BY ALL
           UNION ALL
           SELECT 'tb_tmp3', wf_id, wf_key, count(*) FROM target_keyed GROUP BY ALL)
USING (wf_name, wf_id, wf_key)
"""

DELIVERY_GAPS = f"""
SELECT wf_id + 1 AS first_id, next_id - 1 AS last_id, next_id - 1 - wf_id AS missing_cnt
FROM (SELECT wf_id, lead(wf_id) OVER (ORDER BY wf_id) AS next_id
      FROM (SELECT wf_id FROM control_log UNION SELECT wf_id FROM {ALL_ENVELOPES}))
WHERE next_id - 1 > wf_id
"""

LOAD_LATENCY = f"""
WITH times AS (
    SELECT wf_name, min({timestamp_or_null("sent_key")}) FILTER (type = 'GP_OUT') AS sent,
           min(insert_time) FILTER (type = 'CH_IN') AS loaded
    FROM {LOG_BY_PACKET} GROUP BY wf_id, wf_name, wf_key
), months AS (
    SELECT wf_name, date_trunc('month', loaded)::DATE AS load_month, count(*) AS n,
           list_sort(list(floor(date_diff('microsecond', sent, loaded) / 1e6)::BIGINT)) AS waits
    FROM times WHERE sent IS NOT NULL AND loaded IS NOT NULL GROUP BY ALL)
SELECT wf_name, load_month, n AS packet_cnt, waits[(n + 1) // 2] AS median_wait,
       waits[(95 * n + 99) // 100] AS p95_wait, waits[n] AS max_wait
FROM months
"""

LEARNED_VOLUME_BOUNDS = """
WITH calendar AS (
    SELECT wf_name, x, DATE '2024-01-02' + x::INTEGER AS run_day, x % 7 AS day_of_week
    FROM (SELECT wf_name, unnest(range(120)) AS x
          FROM (SELECT unnest(['tb_tmp1', 'tb_tmp2', 'tb_tmp3']) AS wf_name))
), volumes AS (
    SELECT calendar.*, coalesce(y, 0) AS y FROM calendar
    LEFT JOIN (SELECT wf_name, insert_time::DATE AS run_day, sum(cnt)::BIGINT AS y
               FROM (SELECT DISTINCT * FROM control_log WHERE type = 'GP_OUT') GROUP BY ALL)
    USING (wf_name, run_day)
), weekdays AS (
    SELECT wf_name, day_of_week, avg(x) AS mean_x, avg(y) AS mean_y,
           sum(regr_sxy(y, x)) OVER stream / sum(regr_sxx(y, x)) OVER stream AS slope
    FROM volumes WHERE x < 90 GROUP BY wf_name, day_of_week WINDOW stream AS (PARTITION BY wf_name)
), fitted AS (
    SELECT *, mean_y + slope * (x - mean_x) AS expected
    FROM volumes JOIN weekdays USING (wf_name, day_of_week))
SELECT wf_name, run_day, y AS row_cnt, expected, sigma, abs(y - expected) <= 3 * sigma AS is_ok
FROM fitted
JOIN (SELECT wf_name, sqrt(sum((y - expected) ^ 2) / 90) AS sigma
      FROM fitted WHERE x < 90 GROUP BY wf_name) USING (wf_name)
WHERE x >= 90
"""

ROWS_LOOKED_UP = f"""
SELECT 'latest_range' AS lookup, * REPLACE (id::VARCHAR AS id)
FROM (SELECT * FROM target_latest WHERE id BETWEEN 1000 AND 1999 QUALIFY {IS_LATEST})
UNION ALL SELECT 'keyed_point', * REPLACE (id::VARCHAR AS id) FROM target_keyed k WHERE k.id = 7
UNION ALL
SELECT 'keyed_range', * REPLACE (id::VARCHAR AS id)
FROM target_keyed k WHERE k.id BETWEEN 0 AND 1099
UNION ALL
SELECT 'daily_range', * REPLACE (strftime(id, '%Y-%m-%d %H:%M:%S') AS id, value::VARCHAR AS value)
FROM target_daily d WHERE d.id BETWEEN '2024-03-25 00:00:00' AND '2024-03-31 12:00:00'
"""
