SELECT collector_id, snapshot_date AS list_date,
       row_number() OVER (PARTITION BY collector_id, snapshot_date ORDER BY appid, name) AS list_pos, appid, name
FROM app_stats s
WHERE NOT EXISTS (SELECT 1 FROM app_lists l WHERE l.collector_id = s.collector_id AND l.list_date = s.snapshot_date)
