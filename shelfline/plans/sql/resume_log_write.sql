WITH runs AS (
    SELECT collector_id, snapshot_date, last_batch, logged_at,
           count(l.appid) FILTER (d.appid IS NULL) AS remaining
    FROM (SELECT collector_id, list_date AS snapshot_date, appid FROM app_lists) l
    LEFT JOIN (SELECT DISTINCT collector_id, snapshot_date, appid FROM details) d
        USING (collector_id, snapshot_date, appid)
    JOIN (
        SELECT collector_id, snapshot_date, max(batch_num) AS last_batch, max(written_at) AS logged_at
        FROM app_details GROUP BY ALL
    ) USING (collector_id, snapshot_date)
    GROUP BY ALL
)
SELECT collector_id, snapshot_date, 1 AS line_no,
       format('{},remaining_apps/remaining_apps({}).parquet,{}',
              strftime(logged_at, '%y-%m-%d-%H:%M:%S'), remaining, last_batch + sign(remaining)) AS line_text
FROM runs
UNION ALL
SELECT collector_id, snapshot_date, line_no + if(remaining IS NULL, 0, 1), line_text
FROM resume_log LEFT JOIN runs USING (collector_id, snapshot_date)
