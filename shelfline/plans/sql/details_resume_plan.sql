WITH heads AS (
    SELECT collector_id, snapshot_date AS list_date,
           regexp_replace(arg_min(line_text, line_no), '^\s+|\s+$', '', 'g') AS line
    FROM resume_log GROUP BY ALL
),
entries AS (
    SELECT *, TRY_CAST(split_part(line, ',', 3) AS INT) AS start_batch
    FROM app_lists LEFT JOIN heads USING (collector_id, list_date)
    WHERE line IS NULL
       OR regexp_full_match(line, '[^,]*,[^,]*,\d{1,9}') AND NOT ends_with(split_part(line, ',', 2), '(0).parquet')
)
SELECT collector_id, list_date,
       row_number() OVER (PARTITION BY collector_id, list_date ORDER BY appid, name) AS queue_pos,
       (coalesce(start_batch, 1) + (queue_pos - 1) // 100)::INT AS batch_num, appid, name
FROM entries e
WHERE NOT EXISTS (
    SELECT 1 FROM details d
    WHERE d.collector_id = e.collector_id AND d.snapshot_date = e.list_date
      AND d.batch_num < e.start_batch AND d.appid IS NOT DISTINCT FROM e.appid
)
