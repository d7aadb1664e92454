SELECT appid, TRY_CAST(regexp_extract((data -> 'store_appid')::VARCHAR, '^-?\d+$') AS BIGINT) AS store_appid,
       count(*) AS response_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM responses WHERE store_appid <> appid GROUP BY ALL
