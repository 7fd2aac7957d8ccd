"""Shared DuckDB SQL fragments for parsing payloads and control rows."""

RUN_TIME = "TIMESTAMP '2024-06-01 12:00:00'"
EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"
LOADERS = "('tb_tmp1', 'tb_tmp2', 'tb_tmp3')"
ALL_ENVELOPES = "(SELECT * FROM envelopes UNION ALL SELECT * FROM envelopes_held)"
IS_JSON_OBJECT = "coalesce(CASE WHEN json_valid(wf_data) THEN json_type(wf_data) = 'OBJECT' END, false)"
IS_LATEST = """
    row_number() OVER (PARTITION BY id
                       ORDER BY wf_id DESC, insert_time DESC, wf_key DESC, value DESC) = 1"""


def timestamp_or_null(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND {expr} >= '0001' THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def date_or_null(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def json_field(name: str) -> str:
    return f"CASE WHEN json_valid(wf_data) THEN json_extract_string(wf_data, '$.{name}') END"


def integer_or_null(name: str) -> str:
    expr = json_field(name)
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def text_field(name: str) -> str:
    return f"coalesce({json_field(name)}, '')"


def integer_field(name: str) -> str:
    return f"coalesce({integer_or_null(name)}, 0)"


def typed_rows_sql(source: str, stream: str, insert_time: str = RUN_TIME) -> str:
    """Build a subquery that parses a stream's payloads into typed rows without deduplicating."""
    if stream == "tb_tmp2":
        id_expr = f"coalesce({timestamp_or_null(json_field('id'))}, {EPOCH})"
        value_expr = integer_field("value")
    else:
        id_expr = integer_field("id")
        value_expr = text_field("value")
    return f"""(
    SELECT {insert_time} AS insert_time, {id_expr} AS id, {value_expr} AS value, wf_key, wf_id
    FROM {source} WHERE wf_name = '{stream}')"""


def packets(source: str) -> str:
    return f"""(
    SELECT wf_id, wf_name, wf_key, count(*) AS row_cnt
    FROM {source} WHERE wf_name <> '_gp_exchange' GROUP BY ALL)"""


def manifest_entries_sql(source: str) -> str:
    metric_exprs = [
        f"{integer_field(name)} AS {name}"
        for name in ("cnt", "sum_len", "min_len", "max_len")
    ]
    return f"""(
    SELECT wf_id, {json_field("wf_name")} AS wf_name, {text_field("wf_key")} AS wf_key,
           e.wf_key AS sent_key, {", ".join(metric_exprs)}
    FROM {source} e WHERE e.wf_name = '_gp_exchange')"""


def announcements_sql(source: str) -> str:
    return f"""(
    SELECT DISTINCT wf_id, wf_name, wf_key, cnt
    FROM {manifest_entries_sql(source)} WHERE wf_name <> '_gp_exchange')"""


def send_times_sql(source: str) -> str:
    return f"""(
    SELECT wf_id, max({timestamp_or_null("wf_key")}) AS sent_time
    FROM {source} WHERE wf_name = '_gp_exchange' GROUP BY wf_id HAVING sent_time IS NOT NULL)"""


def manifest_check(source: str) -> str:
    return f"""(
    SELECT wf_id, wf_key, wf_cnt, chk_cnt, chk_row, coalesce(wf_cnt = chk_cnt, false) AS is_ok
    FROM (SELECT wf_id, max(sent_key) AS wf_key, try_cast(sum(cnt) AS BIGINT) AS wf_cnt
          FROM {manifest_entries_sql(source)} WHERE wf_name = '_gp_exchange' GROUP BY wf_id)
    JOIN (SELECT wf_id, count(DISTINCT wf_name) AS chk_cnt, count(*) AS chk_row
          FROM {source} GROUP BY wf_id) USING (wf_id))"""


def input_check(source: str) -> str:
    return f"""(
    SELECT wf_id, wf_name, wf_key, row_cnt AS wf_cnt, coalesce(cnt, 0) AS chk_cnt,
           row_cnt = coalesce(cnt, 0) AS is_ok
    FROM {packets(source)} LEFT JOIN {announcements_sql(source)} USING (wf_id, wf_name, wf_key))"""


def packet_outcomes(source: str) -> str:
    return f"""(
    SELECT wf_id, wf_name, p.wf_key, row_cnt,
           CASE WHEN m.is_ok IS NULL THEN 'no_manifest' WHEN NOT m.is_ok THEN 'manifest_failed'
                WHEN NOT p.is_ok THEN 'input_failed'
                WHEN wf_name NOT IN {LOADERS} THEN 'no_loader' ELSE 'loaded' END AS outcome
    FROM (SELECT wf_id, wf_name, wf_key, wf_cnt AS row_cnt, bool_and(is_ok) AS is_ok
          FROM {input_check(source)} GROUP BY ALL) p
    LEFT JOIN {manifest_check(source)} m USING (wf_id))"""


def packet_states_sql(source: str) -> str:
    return f"""(
    SELECT wf_id, wf_name, wf_key, expected_cnt, coalesce(row_cnt, 0) AS arrived_cnt,
           CASE WHEN expected_cnt IS NULL THEN 'unannounced'
                WHEN arrived_cnt < expected_cnt THEN 'waiting'
                WHEN arrived_cnt = expected_cnt THEN 'complete' ELSE 'overfull' END AS state
    FROM {packets(source)}
    FULL JOIN (SELECT wf_id, wf_name, wf_key, max(cnt) AS expected_cnt
               FROM {announcements_sql(source)} GROUP BY ALL) USING (wf_id, wf_name, wf_key))"""


VALID_ENVELOPES = f"""(
    SELECT * FROM {ALL_ENVELOPES}
    SEMI JOIN (SELECT * FROM {packet_outcomes(ALL_ENVELOPES)} WHERE outcome = 'loaded')
    USING (wf_id, wf_name, wf_key))"""

LOG_BY_PACKET = f"""(
    SELECT wf_id, wf_name, type, insert_time, cnt, l.wf_key AS sent_key,
           CASE WHEN type = 'GP_OUT' THEN {text_field("wf_key")} ELSE l.wf_key END AS wf_key
    FROM control_log l WHERE type IN ('GP_OUT', 'CH_IN') AND wf_name <> '_gp_exchange')"""

LOGGED_COUNTS = f"""(
    SELECT wf_id, wf_name, wf_key,
           first(cnt ORDER BY insert_time DESC, cnt DESC) FILTER (type = 'GP_OUT') AS sent_cnt,
           first(cnt ORDER BY insert_time DESC, cnt DESC) FILTER (type = 'CH_IN') AS loaded_cnt
    FROM {LOG_BY_PACKET} GROUP BY ALL)"""
