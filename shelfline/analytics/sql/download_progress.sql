SELECT collector_id, list_date, entry_count, id_count, total_batches,
       count(DISTINCT batch_num) AS stored_batches, count(DISTINCT record_id) AS stored_records,
       count(DISTINCT record_id) FILTER (is_stub) AS stub_records,
       [n FOR n IN generate_series(1, total_batches) IF NOT list_contains(list(batch_num), n)][1] AS first_missing_batch
FROM (
    SELECT collector_id, list_date, count(*) AS entry_count, count(appid) AS id_count,
           (count(*) + 99) // 100 AS total_batches
    FROM app_lists GROUP BY ALL
)
LEFT JOIN (SELECT *, snapshot_date AS list_date FROM details) USING (collector_id, list_date)
GROUP BY collector_id, list_date, entry_count, id_count, total_batches
