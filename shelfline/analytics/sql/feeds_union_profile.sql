WITH stacked AS (SELECT * FROM app_stats UNION ALL BY NAME SELECT * FROM app_details),
declared AS (
    SELECT column_name, column_type, if(count(*) = 2, 'both', min(feed)) AS found_in
    FROM (SELECT *, 'stats' AS feed FROM (DESCRIBE app_stats) UNION ALL SELECT *, 'details' FROM (DESCRIBE app_details))
    GROUP BY column_name, column_type
)
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       found_in, (SELECT count(*) FROM stacked) AS row_count, count(text) AS non_null_count,
       count(*) FILTER (text IN ('', 'nan', 'None')) AS gap_text_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM stacked) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
RIGHT JOIN declared USING (column_name)
GROUP BY column_name, column_type, found_in
