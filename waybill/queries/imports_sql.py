"""DuckDB reference SQL for the import, load and export queries."""

from waybill.queries.dataset_sql import (
    ALL_ENVELOPES,
    IS_LATEST,
    IS_JSON_OBJECT,
    LOADERS,
    RUN_TIME,
    VALID_ENVELOPES,
    announcements_sql,
    input_check,
    integer_field,
    integer_or_null,
    json_field,
    packet_outcomes,
    timestamp_or_null,
    send_times_sql,
    text_field,
    typed_rows_sql,
)

_VALIDATED_CTE = f"""cleared AS (
    SELECT * FROM envelopes
    WHERE wf_name NOT IN (SELECT wf_name FROM {input_check("envelopes")} WHERE NOT is_ok))"""


def _upsert_sql(source: str) -> str:
    return f"""
    SELECT * FROM (SELECT * FROM target_latest UNION ALL {typed_rows_sql(source, "tb_tmp1")})
    QUALIFY {IS_LATEST}"""


def _replace_sql(source: str, stream: str, target: str, key: str = "wf_key") -> str:
    return f"""
    SELECT * FROM {target}
    WHERE {key} NOT IN (SELECT {key} FROM {source} WHERE wf_name = '{stream}')
    UNION ALL SELECT DISTINCT * FROM {typed_rows_sql(source, stream)}"""


def _targets_after_load_ctes(source: str) -> str:
    """Build the ``stored`` CTE: the rows of all three targets with stream name and byte length."""
    sql_by_stream = {
        "tb_tmp1": _upsert_sql(source),
        "tb_tmp2": _replace_sql(source, "tb_tmp2", "target_daily"),
        "tb_tmp3": _replace_sql(source, "tb_tmp3", "target_keyed"),
    }
    selects = [
        f"""SELECT '{stream}' AS wf_name, wf_id, wf_key, insert_time,
                   strlen(concat(insert_time, id, value, wf_key, wf_id)) AS len FROM ({query})"""
        for stream, query in sql_by_stream.items()
    ]
    return f"stored AS ({' UNION ALL '.join(selects)})"


_OUTPUT_CHECK_CTE = f"""output_check AS (
    SELECT wf_name, wf_id, key_cnt, row_cnt, coalesce(a.cnt, 0) AS chk_cnt,
           row_cnt = chk_cnt AS is_ok, wf_id = max(wf_id) OVER (PARTITION BY wf_name) AS is_newest
    FROM (SELECT wf_name, wf_id, count(DISTINCT wf_key) AS key_cnt, count(*) AS row_cnt
          FROM stored WHERE insert_time = {RUN_TIME} GROUP BY ALL)
    LEFT JOIN (SELECT wf_name, wf_id, sum(cnt)::BIGINT AS cnt
               FROM {announcements_sql("envelopes")} GROUP BY ALL) a USING (wf_name, wf_id))"""


def merged_log_sql(source: str, log_table: str, run_time: str) -> str:
    """Build SQL that merges a source's control rows into the log, keeping each entry's latest version."""
    return f"""
    SELECT wf_id, wf_name, wf_key, type, {text_field("wf_key")} AS packet_key,
           insert_time, cnt, sum_len, wf_data
    FROM (SELECT insert_time, type, wf_name, cnt, sum_len, wf_data, wf_key, wf_id FROM {log_table}
          UNION ALL
          SELECT {run_time}, 'GP_OUT', {text_field("wf_name")}, {integer_field("cnt")},
                 {integer_field("sum_len")}, wf_data, wf_key, wf_id
          FROM {source} WHERE wf_name = '_gp_exchange')
    QUALIFY row_number() OVER (PARTITION BY wf_id, wf_name, wf_key, type, packet_key
        ORDER BY insert_time DESC, cnt DESC, sum_len DESC, wf_data DESC) = 1"""


PACKET_OUTCOMES = f"""
WITH sound AS {VALID_ENVELOPES}, {_targets_after_load_ctes("sound")}
SELECT wf_id, wf_name, wf_key, row_cnt, outcome,
       CASE WHEN outcome = 'loaded' THEN coalesce(n, 0) ELSE 0 END AS target_rows
FROM {packet_outcomes(ALL_ENVELOPES)}
LEFT JOIN (SELECT wf_id, wf_name, wf_key, count(*) AS n
           FROM stored WHERE insert_time = {RUN_TIME} GROUP BY ALL) USING (wf_id, wf_name, wf_key)
"""

EXPORTED_ENVELOPES = """
WITH packed AS (
    SELECT 'tb_tmp2' AS wf_name, wf_key,
           json_object('id', strftime(id, '%Y-%m-%d %H:%M:%S'), 'value', value)::VARCHAR AS wf_data
    FROM target_daily
    UNION ALL
    SELECT 'tb_tmp3', wf_key, json_object('id', id, 'value', value)::VARCHAR FROM target_keyed
), data_rows AS (
    SELECT (SELECT coalesce(max(wf_id), 0) FROM control_log) + dense_rank() OVER (ORDER BY wf_key)
           AS wf_id, *
    FROM packed
), manifest AS (
    SELECT wf_id, coalesce(wf_name, '_gp_exchange') AS name,
           coalesce(wf_key, '2024-06-01 12:00:00') AS its_key,
           CASE WHEN grouping(wf_key) = 0 THEN count(*) ELSE count(DISTINCT wf_name) + 1 END AS cnt,
           sum(strlen(wf_data))::BIGINT AS sum_len,
           min(strlen(wf_data)) AS min_len, max(strlen(wf_data)) AS max_len
    FROM data_rows GROUP BY GROUPING SETS ((wf_id, wf_name, wf_key), (wf_id))
)
SELECT * FROM data_rows
UNION ALL
SELECT wf_id, '_gp_exchange', '2024-06-01 12:00:00',
       json_object('type', 'OUT', 'wf_name', name, 'wf_key', its_key, 'cnt', cnt,
                   'sum_len', sum_len, 'min_len', min_len, 'max_len', max_len, 'time', '0')::VARCHAR
FROM manifest
"""

MERGED_LOG = merged_log_sql("envelopes", "control_log", RUN_TIME)

TARGET_UPSERTED = f"WITH {_VALIDATED_CTE} {_upsert_sql('cleared')}"

TARGET_WITH_PARTITIONS_REPLACED = f"""
WITH {_VALIDATED_CTE} {_replace_sql("cleared", "tb_tmp2", "target_daily")}
"""

TARGET_WITH_KEYS_REPLACED = (
    f"WITH {_VALIDATED_CTE} {_replace_sql('cleared', 'tb_tmp3', 'target_keyed')}"
)

TARGET_WITH_DELIVERIES_REPLACED = f"""
WITH {_VALIDATED_CTE} {_replace_sql("cleared", "tb_tmp3", "target_keyed", "wf_id")}
"""

TARGET_FULLY_REPLACED = f"""
WITH {_VALIDATED_CTE}, batch AS (SELECT DISTINCT * FROM {typed_rows_sql("cleared", "tb_tmp2")})
SELECT * FROM batch UNION ALL SELECT * FROM target_daily WHERE NOT EXISTS (SELECT * FROM batch)
"""

TARGET_APPENDED = f"""
WITH {_VALIDATED_CTE}
SELECT * FROM target_keyed UNION ALL SELECT DISTINCT * FROM {typed_rows_sql("cleared", "tb_tmp3")}
"""

NEW_TARGET = f"WITH {_VALIDATED_CTE} SELECT DISTINCT * FROM {typed_rows_sql('cleared', 'tb_tmp4')}"

OUTPUT_CHECK = f"""
WITH {_VALIDATED_CTE}, {_targets_after_load_ctes("cleared")}, {_OUTPUT_CHECK_CTE} SELECT * FROM output_check
"""

AUDITS = f"""
WITH {_VALIDATED_CTE}, {_targets_after_load_ctes("cleared")}
SELECT insert_time, 'CH_IN' AS type, wf_name, wf_id, wf_key, count(*) AS cnt,
       sum(len)::BIGINT AS sum_len, min(len) AS min_len, max(len) AS max_len
FROM stored WHERE insert_time = {RUN_TIME} GROUP BY ALL
"""

UNREADABLE_ROWS = f"""
SELECT *, CASE
    WHEN NOT {IS_JSON_OBJECT} THEN 'malformed'
    WHEN wf_name = 'tb_tmp2' AND {timestamp_or_null(json_field("id"))} IS NULL THEN 'bad_id'
    WHEN wf_name <> 'tb_tmp2' AND {integer_or_null("id")} IS NULL THEN 'bad_id'
    WHEN wf_name = 'tb_tmp2' AND {integer_or_null("value")} IS NULL THEN 'bad_value'
    WHEN {json_field("value")} IS NULL THEN 'bad_value' END AS reason
FROM envelopes WHERE wf_name IN {LOADERS} AND reason IS NOT NULL
"""

TARGET_REPLAYED = f"""
WITH runs AS (
    SELECT DISTINCT id, value, wf_key, wf_id, sent_time::DATE AS run_day
    FROM {typed_rows_sql("envelopes", "tb_tmp3")} JOIN {send_times_sql("envelopes")} USING (wf_id))
SELECT * FROM runs QUALIFY run_day = max(run_day) OVER (PARTITION BY wf_key)
UNION ALL
SELECT id, value, wf_key, wf_id, NULL FROM target_keyed
WHERE wf_key NOT IN (SELECT wf_key FROM runs)
"""

PUBLISHED_KEYS = f"""
SELECT *, 100 * stray_cnt <= staged_cnt AS published,
       CASE WHEN 100 * stray_cnt <= staged_cnt THEN staged_cnt
            ELSE (SELECT count(*) FROM target_daily t WHERE t.wf_key = s.wf_key) END AS target_cnt
FROM (SELECT wf_key, count(*) AS staged_cnt,
             count(*) FILTER (strftime(id, '%Y-%m-%d') <> wf_key) AS stray_cnt
      FROM (SELECT DISTINCT * FROM {typed_rows_sql(ALL_ENVELOPES, "tb_tmp2")}) GROUP BY wf_key) s
"""
