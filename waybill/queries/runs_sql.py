"""DuckDB reference SQL for single and consecutive end-to-end import runs."""

from waybill.queries.dataset_sql import (
    EPOCH,
    IS_LATEST,
    LOADERS,
    RUN_TIME,
    manifest_check,
    manifest_entries_sql,
    packets,
    typed_rows_sql,
)
from waybill.queries.imports_sql import EXPORTED_ENVELOPES, merged_log_sql

_INITIAL_TABLES = ("control_log", "target_latest", "target_daily", "target_keyed")
_NIGHTLY_RUN_TIMES = (
    "TIMESTAMP '2024-06-06 02:00:00'",
    "TIMESTAMP '2024-06-07 02:00:00'",
)
_NEXT_DAY_RUN_TIME = "TIMESTAMP '2024-06-02 12:00:00'"


def _import_run_ctes(
    prefix: str, source: str, run_time: str, previous_prefix: str = ""
) -> str:
    """Build the CTEs for one import run's checks and tables, with names starting with ``prefix``.

    The initial state comes from the control log and targets prefixed with ``previous_prefix``.
    """
    log_table, latest_table, daily_table, keyed_table = (
        previous_prefix + name for name in _INITIAL_TABLES
    )
    source_cte = f"{prefix}source"
    validated_cte = f"{prefix}admitted"

    def replace_by_key_sql(target: str, stream: str) -> str:
        return f"""
        SELECT * FROM {target}
        WHERE wf_key NOT IN (SELECT wf_key FROM {validated_cte} WHERE wf_name = '{stream}')
        UNION ALL SELECT DISTINCT * FROM {typed_rows_sql(validated_cte, stream, run_time)}"""

    ctes = {
        "source": source,
        "manifests": f"FROM {manifest_check(source_cte)}",
        "merged": merged_log_sql(source_cte, log_table, run_time),
        "stop": f"""
        SELECT CASE
            WHEN NOT coalesce((SELECT bool_and(is_ok) FROM {prefix}manifests), false)
            THEN 'manifest_failed'
            WHEN NOT EXISTS (
                FROM {manifest_entries_sql(source_cte)} r
                WHERE wf_name = '_gp_exchange'
                  AND wf_id = (SELECT max(wf_id) FROM {source_cte} WHERE wf_name = '_gp_exchange')
                  AND cnt = (SELECT count(*) FROM {prefix}merged m
                             WHERE m.wf_id = r.wf_id AND type = 'GP_OUT' AND insert_time = {run_time}))
            THEN 'control_failed' END AS reason""",
        "control_log": f"""
        SELECT * EXCLUDE (packet_key) FROM {prefix}merged
        WHERE (FROM {prefix}stop) IS DISTINCT FROM 'manifest_failed'
        UNION ALL BY NAME FROM {log_table} WHERE (FROM {prefix}stop) = 'manifest_failed'""",
        "announced": f"""
        SELECT DISTINCT wf_id, wf_name, packet_key AS wf_key, cnt
        FROM {prefix}merged WHERE type = 'GP_OUT'""",
        "inputs": f"""
        SELECT wf_id, wf_name, wf_key, row_cnt, coalesce(cnt, 0) AS chk_cnt
        FROM {packets(source_cte)} LEFT JOIN {prefix}announced USING (wf_id, wf_name, wf_key)
        WHERE wf_name IN {LOADERS} AND (FROM {prefix}stop) IS NULL""",
        "admitted": f"""
        FROM {source_cte} WHERE wf_name IN (
            SELECT wf_name FROM {prefix}inputs GROUP BY wf_name HAVING bool_and(row_cnt = chk_cnt))""",
        "target_latest": f"""
        FROM (FROM {latest_table} UNION ALL {typed_rows_sql(validated_cte, "tb_tmp1", run_time)})
        QUALIFY {IS_LATEST}""",
        "target_daily": replace_by_key_sql(daily_table, "tb_tmp2"),
        "target_keyed": replace_by_key_sql(keyed_table, "tb_tmp3"),
        "stored": " UNION ALL ".join(
            f"""SELECT 'tb_tmp{stream_number}' AS wf_name, wf_id, wf_key, insert_time,
                       insert_time = {run_time} AS is_new FROM {prefix}{target}"""
            for stream_number, target in enumerate(_INITIAL_TABLES[1:], 1)
        ),
        "outputs": f"""
        SELECT wf_name, wf_id, row_cnt, coalesce(cnt, 0) AS chk_cnt
        FROM (SELECT wf_name, wf_id, count(*) AS row_cnt FROM {prefix}stored
              WHERE is_new AND wf_name IN (SELECT wf_name FROM {validated_cte}) GROUP BY ALL)
        LEFT JOIN (SELECT wf_name, wf_id, sum(cnt)::BIGINT AS cnt FROM {prefix}announced GROUP BY ALL)
        USING (wf_name, wf_id) QUALIFY wf_id = max(wf_id) OVER (PARTITION BY wf_name)""",
        "statuses": f"""
        SELECT wf_name, coalesce((FROM {prefix}stop), CASE
            WHEN wf_name NOT IN (SELECT wf_name FROM {source_cte}) THEN 'absent'
            WHEN wf_name NOT IN (SELECT wf_name FROM {validated_cte}) THEN 'input_failed'
            WHEN wf_name IN (SELECT wf_name FROM {prefix}outputs WHERE row_cnt <> chk_cnt)
            THEN 'output_failed' ELSE 'loaded' END) AS status
        FROM (SELECT unnest(list_value{LOADERS}) AS wf_name)""",
        "left": f"""
        FROM {source_cte} WHERE wf_name NOT IN (
            SELECT wf_name FROM {prefix}statuses WHERE status = 'loaded'
            UNION ALL SELECT '_gp_exchange' FROM {prefix}stop WHERE reason IS NULL)""",
    }
    return ", ".join(
        f"{prefix}{name} AS MATERIALIZED ({query})" for name, query in ctes.items()
    )


def _stored_row_counts_sql(prefix: str, run_time: str) -> str:
    return f"""
    SELECT {run_time} AS run_time, wf_name, status, count(wf_id) AS target_rows,
           count(*) FILTER (is_new) AS new_rows,
           count(*) FILTER (is_new AND wf_id NOT IN (
               SELECT wf_id FROM {prefix}source WHERE wf_name = '_gp_exchange')) AS carried_rows,
           count(DISTINCT (wf_id, wf_key)) FILTER (is_new AND status = 'loaded') AS audit_rows,
           (SELECT count(*) FROM {prefix}left l WHERE l.wf_name = s.wf_name) AS source_rows
    FROM {prefix}statuses s LEFT JOIN {prefix}stored USING (wf_name) GROUP BY s.wf_name, status"""


def _run_record_sql(prefix: str, run_time: str) -> str:
    return f"""
    SELECT {run_time} AS run_time, *, CASE
        WHEN step = 'profile' THEN if(wf_name IN {LOADERS}, 'load', 'no_loader')
        WHEN found_cnt = expected_cnt THEN 'ok' ELSE 'failed' END AS result
    FROM (SELECT 'manifest' AS step, NULL AS wf_name, wf_id, wf_key, chk_cnt AS found_cnt,
                 wf_cnt AS expected_cnt FROM {prefix}manifests
          UNION ALL
          SELECT 'profile', wf_name, NULL, NULL, count(*), NULL FROM {prefix}source
          WHERE wf_name <> '_gp_exchange' AND (FROM {prefix}stop) IS NULL GROUP BY wf_name
          UNION ALL SELECT 'input', wf_name, wf_id, wf_key, row_cnt, chk_cnt FROM {prefix}inputs
          UNION ALL SELECT 'output', wf_name, wf_id, NULL, row_cnt, chk_cnt FROM {prefix}outputs)"""


_FIRST_RUN_CTES = _import_run_ctes("first_", "FROM envelopes", RUN_TIME)
_ARRIVALS_QUERY_PREFIX = (
    "SELECT * EXCLUDE (arrival_time) FROM envelope_arrivals WHERE arrival_time"
)

IMPORT_SUMMARY = f"""
WITH {_FIRST_RUN_CTES}
SELECT s.wf_name, scope, status, count(wf_id) AS row_cnt,
       coalesce(min(wf_id), 0) AS min_id, coalesce(max(wf_id), 0) AS max_id,
       coalesce(min(insert_time), {EPOCH}) AS min_time,
       coalesce(max(insert_time), {EPOCH}) AS max_time
FROM (SELECT *, unnest(['all', 'now']) AS scope FROM first_statuses) s
LEFT JOIN first_stored t ON s.wf_name = t.wf_name AND (scope = 'all' OR is_new)
GROUP BY ALL
"""

ROW_COUNTS_AFTER_IMPORT = f"""
WITH {_FIRST_RUN_CTES} SELECT * EXCLUDE (run_time, status, carried_rows) FROM ({_stored_row_counts_sql("first_", RUN_TIME)})
"""

ROW_COUNTS_AFTER_TWO_NIGHTS = f"""
WITH {_import_run_ctes("first_", f"{_ARRIVALS_QUERY_PREFIX} < {_NIGHTLY_RUN_TIMES[0]}", _NIGHTLY_RUN_TIMES[0])},
     {_import_run_ctes("next_", f"FROM first_left UNION ALL {_ARRIVALS_QUERY_PREFIX} >= {_NIGHTLY_RUN_TIMES[0]}", _NIGHTLY_RUN_TIMES[1], "first_")}
{_stored_row_counts_sql("first_", _NIGHTLY_RUN_TIMES[0])} UNION ALL {_stored_row_counts_sql("next_", _NIGHTLY_RUN_TIMES[1])}
"""

RECORDS_OF_TWO_RUNS = f"""
WITH {_FIRST_RUN_CTES}, {_import_run_ctes("next_", "FROM first_left UNION ALL FROM envelopes_held", _NEXT_DAY_RUN_TIME, "first_")}
{_run_record_sql("first_", RUN_TIME)} UNION ALL {_run_record_sql("next_", _NEXT_DAY_RUN_TIME)}
"""


def _round_trip_comparison_sql(stream: str, target: str) -> str:
    def count_by_key_sql(alias: str, query: str) -> str:
        return f"(SELECT wf_key, count(*) AS {alias} FROM ({query}) GROUP BY wf_key)"

    original_sql, imported_sql = (
        f"SELECT wf_key, id, value FROM {prefix}{target}" for prefix in ("", "trip_")
    )
    return f"""
    SELECT '{stream}' AS wf_name, * FROM {count_by_key_sql("original", original_sql)}
    FULL JOIN {count_by_key_sql("imported", imported_sql)} USING (wf_key)
    LEFT JOIN {count_by_key_sql("missing", f"{original_sql} EXCEPT {imported_sql}")} USING (wf_key)
    LEFT JOIN {count_by_key_sql("extra", f"{imported_sql} EXCEPT {original_sql}")} USING (wf_key)"""


ROUND_TRIP_BY_KEY = f"""
WITH {", ".join(f"empty_{name} AS (FROM {name} LIMIT 0)" for name in _INITIAL_TABLES)},
     {_import_run_ctes("trip_", EXPORTED_ENVELOPES, RUN_TIME, "empty_")}
SELECT wf_name, wf_key, wf_id, status, coalesce(original, 0) AS original_cnt,
       coalesce(imported, 0) AS imported_cnt, coalesce(missing, 0) AS missing_cnt,
       coalesce(extra, 0) AS extra_cnt, missing_cnt + extra_cnt = 0 AS is_ok
FROM ({_round_trip_comparison_sql("tb_tmp2", "target_daily")} UNION ALL {_round_trip_comparison_sql("tb_tmp3", "target_keyed")})
JOIN trip_statuses USING (wf_name)
LEFT JOIN (SELECT DISTINCT wf_name, wf_key, wf_id FROM trip_source) USING (wf_name, wf_key)
"""
