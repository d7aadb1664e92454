SELECT DISTINCT appid, TRY_CAST(regexp_extract(id::VARCHAR, '^-?\d+$') AS BIGINT) AS descriptor_id,
       CASE WHEN json_type(literal_value, '$.notes') = 'VARCHAR' THEN literal_value ->> 'notes' END AS notes
FROM (
    SELECT appid, literal_value, unnest(json_extract(literal_value, '$.ids[*]')) AS id
    FROM newest_details JOIN nested ON column_name = 'content_descriptors' AND text = content_descriptors
)
WHERE descriptor_id IS NOT NULL
