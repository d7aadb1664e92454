SELECT appid, name, row_number() OVER (ORDER BY appid) AS queue_pos, (queue_pos + 99) // 100 AS batch_num,
       (count(*) OVER () + 99) // 100 AS total_batches
FROM newest_stats
ANTI JOIN (
    SELECT appid FROM details WHERE NOT is_stub AND snapshot_date = (SELECT max(snapshot_date) FROM app_details)
) USING (appid)
