SELECT snapshot_date, column_name,
       count(*) FILTER (coalesce(text, '') IN ('', 'nan', 'None')) AS gap_count,
       count(strict_value) AS strict_count,
       count(literal_value) - strict_count AS literal_only_count,
       count(*) - gap_count - count(literal_value) AS broken_count
FROM (SELECT DISTINCT * FROM app_details)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (price_overview, metacritic, categories, genres))
LEFT JOIN nested USING (column_name, text)
GROUP BY snapshot_date, column_name
