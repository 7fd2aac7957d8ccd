"""DuckDB reference SQL for the jobs on downloaded CSV files."""

from waybill.queries.dataset_sql import RUN_TIME, date_or_null


def _finite_number_or_null(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


_SPLIT_LINES = """(
    SELECT *, [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM measure_lines WHERE line_no > 1)"""

_VALIDATED_LINES = f"""(
    SELECT file_name, line_no, line, fields[1] AS a, fields[2] AS b,
           {date_or_null("fields[3]")} AS c, {_finite_number_or_null("fields[4]")} AS d,
           CASE WHEN line = '' THEN 'blank' WHEN line = 'A,B,C,D' THEN 'header'
                WHEN len(fields) <> 4 THEN 'field_count'
                WHEN fields[3] IS NOT NULL AND c IS NULL THEN 'bad_date'
                WHEN fields[4] IS NOT NULL AND d IS NULL THEN 'bad_number' END AS reason
    FROM {_SPLIT_LINES})"""

MEASURE_SUMS = f"""
SELECT a, b, c, coalesce(sum(d), 0) AS d, {RUN_TIME} AS insert_time FROM {_VALIDATED_LINES}
WHERE reason IS NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL GROUP BY a, b, c
"""

NUMBERED_ROWS = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_no, a, b, c, d,
       {RUN_TIME} AS insert_time
FROM {_VALIDATED_LINES} WHERE reason IS NULL
"""

NUMBERED_COPIES = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no,
       a, b, c, d
FROM {_VALIDATED_LINES} WHERE reason IS NULL
"""

REJECTED_LINES = f"""
SELECT file_name, line_no, line, reason FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL
"""

INFERRED_TYPES = f"""
WITH kinds AS (
    SELECT file_name, column_name,
           CASE WHEN v IS NULL THEN 'empty'
                WHEN regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
                THEN 'integer'
                WHEN {_finite_number_or_null("v")} IS NOT NULL THEN 'decimal'
                WHEN {date_or_null("v")} IS NOT NULL THEN 'date' ELSE 'text' END AS kind
    FROM (SELECT file_name, unnest(['A', 'B', 'C', 'D']) AS column_name, unnest(fields) AS v
          FROM {_SPLIT_LINES} WHERE len(fields) = 4))
SELECT file_name, column_name, count(*) FILTER (kind = 'empty') AS empty_cnt,
       count(*) FILTER (kind = 'integer') AS integer_cnt,
       count(*) FILTER (kind = 'decimal') AS decimal_cnt,
       count(*) FILTER (kind = 'date') AS date_cnt, count(*) FILTER (kind = 'text') AS text_cnt,
       CASE count(*) - empty_cnt WHEN 0 THEN 'string' WHEN integer_cnt THEN 'bigint'
            WHEN integer_cnt + decimal_cnt THEN 'double' WHEN date_cnt THEN 'date'
            ELSE 'string' END AS inferred_type
FROM kinds GROUP BY file_name, column_name
"""
