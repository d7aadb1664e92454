SELECT DISTINCT record_id, snapshot_date, store_appid, v ->> 'currency' AS currency,
       TRY_CAST(regexp_extract((v -> 'initial')::VARCHAR, '^-?\d+$') AS BIGINT) AS initial,
       TRY_CAST(regexp_extract((v -> 'final')::VARCHAR, '^-?\d+$') AS BIGINT) AS final,
       CASE WHEN json_type(v, '$.final_formatted') = 'VARCHAR' THEN v ->> 'final_formatted' END AS final_formatted
FROM app_details
JOIN (
    SELECT text AS price_overview, literal_value AS v
    FROM nested WHERE column_name = 'price_overview' AND strict_value IS NULL
) USING (price_overview)
WHERE json_type(v, '$.currency') = 'VARCHAR' AND final IS NOT NULL
