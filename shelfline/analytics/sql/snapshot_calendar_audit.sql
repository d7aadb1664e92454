WITH stored AS (
    SELECT collector_id, snapshot_date FROM app_stats UNION SELECT collector_id, snapshot_date FROM app_details
),
due AS (
    SELECT DISTINCT collector_id,
           unnest(generate_series(min(snapshot_date) OVER (), max(snapshot_date) OVER (), INTERVAL 1 DAY))::DATE
               AS run_date
    FROM stored
)
SELECT collector_id, run_date, week_start,
       strftime(run_date, 'stats_all_%Y_%m_%d') AS stats_table,
       strftime(week_start, 'details_raw_%Y_%m_%d') AS details_table,
       (SELECT count(DISTINCT record_id) FROM app_stats s
        WHERE s.collector_id = d.collector_id AND snapshot_date = run_date) AS stats_rows,
       (SELECT count(DISTINCT record_id) FROM app_stats s
        WHERE s.collector_id = d.collector_id AND snapshot_date = run_date
          AND written_at::DATE > run_date) AS late_rows,
       (SELECT count(DISTINCT record_id) FROM app_details r
        WHERE r.collector_id = d.collector_id AND snapshot_date = week_start) AS details_rows
FROM (SELECT *, date_trunc('week', run_date)::DATE AS week_start FROM due) d
