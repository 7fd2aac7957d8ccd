-- What one target took in during one period.
SELECT :target AS target,
       :period_start AS period_start,
       count(*) AS row_cnt,
       count(DISTINCT wf_id) AS delivery_cnt,
       count(DISTINCT wf_key) AS key_cnt
FROM IDENTIFIER(:target)
WHERE insert_time >= CAST(:period_start AS timestamp_ntz)
  AND insert_time < CAST(:period_end AS timestamp_ntz)
