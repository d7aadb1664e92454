SELECT field_name, json_kind, count(*) AS record_count,
       count(*) / (SELECT count(data) FROM responses) AS share,
       field_name IN (SELECT column_name FROM (DESCRIBE app_details) WHERE column_type = 'VARCHAR') AS declared,
       count(*) FILTER (json_kind <> 'null') OVER (PARTITION BY field_name) > 1 AS mixed
FROM (
    SELECT field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_kind
    FROM (SELECT unnest(json_keys(data)) AS field_name, unnest(json_type(data, '$.*')) AS kind FROM responses)
)
GROUP BY field_name, json_kind
