"""DuckDB reference queries for the SQL, keyed-table and database jobs."""

MONTH_TOTALS = """
SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS day_cnt,
       sum(n)::BIGINT AS row_cnt, try_cast(sum(day_total) AS BIGINT) AS total,
       try_cast(max(day_total) AS BIGINT) AS max_day_total
FROM (SELECT id::DATE AS day, count(*) AS n, sum(value) AS day_total FROM target_daily GROUP BY ALL)
GROUP BY ALL
"""

FILTERED_PET_COUNTS = """
SELECT pet_type, year(birth_date)::INTEGER AS birth_year, count(*) AS pet_cnt,
       count(DISTINCT owner) AS owner_cnt
FROM pets
WHERE year(birth_date) BETWEEN 2015 AND 2022
  AND (pet_type IN ('Ferret', 'Rabbit', 'Gecko') OR suffix(name, 'd''Orvu')
       OR owner = 'x'' OR ''1''=''1')
GROUP BY ALL
"""

LONG_PAYLOAD_COUNTS = """
SELECT wf_name, max_len, count(wf_id) AS row_cnt,
       count(*) FILTER (strlen(wf_data) > max_len) AS long_cnt,
       count(DISTINCT wf_id) FILTER (strlen(wf_data) > max_len) AS long_delivery_cnt
FROM (VALUES ('tb_tmp1', 64), ('tb_tmp2', 40), ('tb_tmp3', 64), ('tb_tmp9', 64)) l(wf_name, max_len)
LEFT JOIN envelopes USING (wf_name)
GROUP BY wf_name, max_len
"""

MONTHLY_INTAKE = """
SELECT target, period_start, count(wf_id) AS row_cnt, count(DISTINCT wf_id) AS delivery_cnt,
       count(DISTINCT wf_key) AS key_cnt
FROM (SELECT target, make_date(2024, unnest([1, 2, 3, 4, 5]), 1) AS period_start
      FROM (SELECT unnest(['target_latest', 'target_daily', 'target_keyed']) AS target))
LEFT JOIN (
    SELECT *, date_trunc('month', insert_time)::DATE AS period_start
    FROM (SELECT 'target_latest' AS target, insert_time, wf_id, wf_key FROM target_latest
          UNION ALL SELECT 'target_daily', insert_time, wf_id, wf_key FROM target_daily
          UNION ALL SELECT 'target_keyed', insert_time, wf_id, wf_key FROM target_keyed)
) USING (target, period_start)
GROUP BY target, period_start
"""

RELOADED_PETS = """
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM pet_feed WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY pet_id) = 1)
SELECT * FROM accepted
UNION ALL
SELECT * FROM pets WHERE coalesce(pet_id > (SELECT max(pet_id) FROM accepted), true)
"""
