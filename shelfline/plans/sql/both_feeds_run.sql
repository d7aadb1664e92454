SELECT collector_id,
       ((row_number() OVER (PARTITION BY collector_id ORDER BY appid, entry.name) + 99) // 100)::INT AS batch_num,
       appid, entry.name AS list_name,
       CASE WHEN fetch_id IS NULL THEN 'unanswered' WHEN data IS NULL THEN 'stub' ELSE 'detail' END AS outcome,
       CASE WHEN outcome = 'stub' THEN appid
            ELSE TRY_CAST(regexp_extract((data -> 'store_appid')::VARCHAR, '^-?\d+$') AS BIGINT) END AS store_appid,
       CASE WHEN outcome = 'stub' THEN entry.name
            WHEN json_type(data, '$.name') = 'VARCHAR' THEN data ->> 'name' END AS name
FROM crawl_rows entry LEFT JOIN last_answers USING (collector_id, snapshot_date, appid)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM stats_pages WHERE isodow(snapshot_date) = 1)
