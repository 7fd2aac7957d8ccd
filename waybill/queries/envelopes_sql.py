"""DuckDB reference queries for the checks and reports on pending envelopes."""

from waybill.queries.dataset_sql import (
    ALL_ENVELOPES,
    EPOCH,
    IS_JSON_OBJECT,
    LOADERS,
    LOGGED_COUNTS,
    announcements_sql,
    input_check,
    integer_field,
    integer_or_null,
    manifest_check,
    manifest_entries_sql,
    json_field,
    packet_states_sql,
    packets,
    date_or_null,
    timestamp_or_null,
    send_times_sql,
    text_field,
)

MANIFEST_CHECK = f"SELECT * FROM {manifest_check(ALL_ENVELOPES)}"

MANIFEST_CHECK_AS_JSON = f"""
SELECT to_json(texts)::VARCHAR AS json
FROM (SELECT COLUMNS(*)::VARCHAR FROM {manifest_check(ALL_ENVELOPES)}) texts
"""

INPUT_CHECK = f"SELECT * FROM {input_check(ALL_ENVELOPES)}"

INPUT_CHECK_WITH_LOG = f"""
SELECT wf_id, wf_name, wf_key, row_cnt AS wf_cnt, coalesce(cnt, sent_cnt, 0) AS chk_cnt,
       wf_cnt = chk_cnt AS is_ok
FROM {packets(ALL_ENVELOPES)}
LEFT JOIN {announcements_sql(ALL_ENVELOPES)} USING (wf_id, wf_name, wf_key)
LEFT JOIN {LOGGED_COUNTS} USING (wf_id, wf_name, wf_key)
"""


def _gates_sql(source: str) -> str:
    return f"""
    SELECT '{source}' AS source, gate, count(is_ok) AS checked_cnt,
           count(*) FILTER (NOT is_ok) AS failed_cnt,
           failed_cnt = 0 AND (gate <> 'manifest' OR checked_cnt > 0) AS passed
    FROM (SELECT unnest(['manifest', 'tb_tmp1', 'tb_tmp2', 'tb_tmp3']) AS gate)
    LEFT JOIN (SELECT 'manifest' AS gate, is_ok FROM {manifest_check(source)}
               UNION ALL
               SELECT wf_name, is_ok FROM {input_check(source)} WHERE wf_name IN {LOADERS})
    USING (gate)
    GROUP BY gate"""


GATES = f"""
SELECT *, passed AND bool_or(gate = 'manifest' AND passed) OVER (PARTITION BY source) AS may_load
FROM ({_gates_sql("envelopes")} UNION ALL {_gates_sql("envelopes_held")})
"""

STREAM_PROFILE = f"""
SELECT wf_name, count(*) AS row_cnt,
       min(wf_id) AS min_id, max(wf_id) AS max_id, count(DISTINCT wf_id) AS cnt_id,
       min(wf_key) AS min_key, max(wf_key) AS max_key, count(DISTINCT wf_key) AS cnt_key,
       CASE WHEN wf_name = '_gp_exchange' THEN 'control'
            WHEN wf_name IN {LOADERS} THEN 'load' ELSE 'no_loader' END AS route
FROM {ALL_ENVELOPES} GROUP BY wf_name
"""

DELIVERY_COMPLETENESS = f"""
WITH sides AS (
    SELECT wf_id, row_cnt, said FROM {packets(ALL_ENVELOPES)}
    FULL JOIN (SELECT DISTINCT wf_id, wf_name, wf_key, true AS said FROM {announcements_sql(ALL_ENVELOPES)})
    USING (wf_id, wf_name, wf_key))
SELECT wf_id, declared_cnt, count(said) AS announced_cnt, count(row_cnt) AS arrived_cnt,
       count(said) FILTER (row_cnt IS NULL) AS missing_cnt,
       count(row_cnt) FILTER (said IS NULL) AS unannounced_cnt,
       coalesce(declared_cnt = arrived_cnt AND missing_cnt + unannounced_cnt = 0, false) AS is_ok
FROM (SELECT DISTINCT wf_id FROM {ALL_ENVELOPES})
LEFT JOIN sides USING (wf_id)
LEFT JOIN (SELECT wf_id, max(cnt) - 1 AS declared_cnt FROM {manifest_entries_sql(ALL_ENVELOPES)}
           WHERE wf_name = '_gp_exchange' GROUP BY wf_id) USING (wf_id)
GROUP BY wf_id, declared_cnt
"""

RECONCILED_PACKETS = f"""
WITH arrived AS (
    SELECT wf_id, wf_name, wf_key, count(*) AS n, sum(strlen(wf_data))::BIGINT AS bytes,
           min(strlen(wf_data)) AS shortest, max(strlen(wf_data)) AS longest
    FROM {ALL_ENVELOPES} WHERE wf_name <> '_gp_exchange' GROUP BY ALL
), sent AS (
    SELECT wf_id, wf_name, wf_key, count(*) AS versions, min(cnt) AS cnt, min(sum_len) AS sum_len,
           min(min_len) AS min_len, min(max_len) AS max_len
    FROM (SELECT DISTINCT * EXCLUDE (sent_key) FROM {manifest_entries_sql(ALL_ENVELOPES)})
    WHERE wf_name <> '_gp_exchange' GROUP BY ALL)
SELECT wf_id, wf_name, wf_key, coalesce(n, 0) AS row_cnt, coalesce(bytes, 0) AS byte_cnt,
       CASE WHEN versions = 1 THEN cnt END AS sent_cnt,
       CASE WHEN versions = 1 THEN sum_len END AS sent_len,
       CASE WHEN versions IS NULL THEN 'unannounced' WHEN versions > 1 THEN 'conflict'
            WHEN n IS NULL THEN 'missing' WHEN n < cnt THEN 'short' WHEN n > cnt THEN 'surplus'
            WHEN bytes <> sum_len OR shortest <> min_len OR longest <> max_len THEN 'altered'
            ELSE 'ok' END AS status
FROM arrived FULL JOIN sent USING (wf_id, wf_name, wf_key)
"""

PACKETS_AGAINST_LOG = f"""
SELECT wf_id, wf_name, wf_key, row_cnt, sent_cnt, loaded_cnt,
       CASE WHEN loaded_cnt IS NOT NULL THEN 'loaded_before' WHEN sent_cnt IS NULL THEN 'new'
            WHEN sent_cnt = row_cnt THEN 'waiting' ELSE 'mismatch' END AS status
FROM {packets(ALL_ENVELOPES)} LEFT JOIN {LOGGED_COUNTS} USING (wf_id, wf_name, wf_key)
"""

LATE_PACKETS = f"""
SELECT wf_id, wf_name, wf_key, sent_time,
       (sent_time::DATE - {date_or_null("wf_key")})::INTEGER AS days_late, row_cnt
FROM {packets(ALL_ENVELOPES)} JOIN {send_times_sql(ALL_ENVELOPES)} USING (wf_id) WHERE days_late >= 1
"""

READINESS = f"""
SELECT wf_name, wf_key, count(*) AS packet_cnt,
       count(*) FILTER (arrived_cnt = expected_cnt) AS complete_cnt,
       count(*) FILTER (arrived_cnt > expected_cnt) AS overfull_cnt,
       CASE WHEN overfull_cnt > 0 THEN 'failed' WHEN complete_cnt = packet_cnt THEN 'ready'
            ELSE 'waiting' END AS state
FROM {packet_states_sql(ALL_ENVELOPES)} WHERE wf_name IN {LOADERS} GROUP BY wf_name, wf_key
"""

SHRINKING_PACKETS = f"""
SELECT wf_id, wf_name, wf_key, count(*) AS row_cnt, count(DISTINCT wf_data) AS payload_cnt,
       count(DISTINCT (id, value)) AS typed_cnt, count(DISTINCT id) AS id_cnt
FROM (SELECT *,
             CASE WHEN wf_name = 'tb_tmp2'
                  THEN coalesce({timestamp_or_null(json_field("id"))}, {EPOCH})::VARCHAR
                  ELSE {integer_field("id")}::VARCHAR END AS id,
             CASE WHEN wf_name = 'tb_tmp2' THEN {integer_field("value")}::VARCHAR
                  ELSE {text_field("value")} END AS value
      FROM envelopes WHERE wf_name IN {LOADERS})
GROUP BY wf_id, wf_name, wf_key HAVING id_cnt < row_cnt
"""

FIELD_QUALITY = f"""
WITH readings AS (
    SELECT wf_name, 'id' AS field, {IS_JSON_OBJECT} AS well_formed,
           {json_field("id")} IS NOT NULL AS present,
           CASE WHEN wf_name = 'tb_tmp2' THEN {timestamp_or_null(json_field("id"))} IS NOT NULL
                ELSE {integer_or_null("id")} IS NOT NULL END AS readable
    FROM {ALL_ENVELOPES}
    UNION ALL
    SELECT wf_name, 'value', {IS_JSON_OBJECT}, {json_field("value")} IS NOT NULL,
           CASE WHEN wf_name = 'tb_tmp2' THEN {integer_or_null("value")} IS NOT NULL
                ELSE {json_field("value")} IS NOT NULL END
    FROM {ALL_ENVELOPES})
SELECT wf_name, field, count(*) AS row_cnt, count(*) FILTER (NOT well_formed) AS malformed_cnt,
       count(*) FILTER (well_formed AND NOT present) AS absent_cnt,
       count(*) FILTER (present AND NOT readable) AS mistyped_cnt,
       count(*) FILTER (readable) AS readable_cnt
FROM readings WHERE wf_name <> '_gp_exchange' GROUP BY ALL
"""

SCHEMA_DRIFT = f"""
SELECT wf_name, m.key AS field,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type,
       count(*) AS row_cnt, min(wf_id) AS first_id, max(wf_id) AS last_id
FROM (SELECT wf_id, wf_name, CASE WHEN {IS_JSON_OBJECT} THEN wf_data ELSE '{{}}' END AS payload
      FROM {ALL_ENVELOPES}) e
JOIN LATERAL json_each(e.payload) m ON true
GROUP BY ALL
"""
