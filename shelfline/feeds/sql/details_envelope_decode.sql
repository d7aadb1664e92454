SELECT *, coalesce(store_appid <> appid, false) AS redirected
FROM (
    SELECT fetch_id, appid,
           CASE WHEN is_throttled THEN 'rate_limited' WHEN data IS NOT NULL THEN 'detail'
                WHEN success = 'false' THEN 'refused' ELSE 'unreadable' END AS outcome,
           CASE WHEN data IS NULL AND NOT is_throttled THEN appid
                ELSE TRY_CAST(regexp_extract((data -> 'store_appid')::VARCHAR, '^-?\d+$') AS BIGINT) END AS store_appid,
           CASE WHEN data IS NULL AND NOT is_throttled THEN name
                WHEN json_type(data, '$.name') = 'VARCHAR' THEN data ->> 'name' END AS name,
           CASE WHEN json_type(data, '$.type') = 'VARCHAR' THEN data ->> 'type' END AS type
    FROM responses
)
