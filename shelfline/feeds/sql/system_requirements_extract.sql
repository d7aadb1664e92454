SELECT appid, platform, tier,
       TRY_CAST(memory.amount AS DOUBLE) * if(upper(memory.unit) = 'GB', 1024, 1) AS memory_mb,
       TRY_CAST(storage.amount AS DOUBLE) * if(upper(storage.unit) = 'GB', 1024, 1) AS storage_mb
FROM (
    SELECT appid, split_part(column_name, '_', 1) AS platform, tier,
           regexp_replace(literal_value ->> tier, '<[^>]*>', '', 'g') AS plain,
           regexp_extract(plain, '(?i)memory: *(\d+(?:\.\d+)?) *([mg]b)', ['amount', 'unit']) AS memory,
           regexp_extract(plain, '(?i)storage: *(\d+(?:\.\d+)?) *([mg]b)', ['amount', 'unit']) AS storage
    FROM (
        SELECT *, unnest(['minimum', 'recommended']) AS tier
        FROM newest_details UNPIVOT (text FOR column_name IN (pc_requirements, mac_requirements, linux_requirements))
    )
    JOIN nested USING (column_name, text)
    WHERE json_type(literal_value, '$.' || tier) = 'VARCHAR'
)
