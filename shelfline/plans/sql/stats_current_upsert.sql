SELECT * EXCLUDE (record_id, collector_id, snapshot_date, page, written_at), record_id, snapshot_date,
       min(snapshot_date) OVER (PARTITION BY appid) AS first_seen
FROM app_stats WHERE appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY snapshot_date DESC, record_id DESC) = 1
