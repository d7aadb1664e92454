WITH loaded AS (
    SELECT 'raw' AS kind, snapshot_date, store_appid IS NOT NULL AS has_value FROM app_details
    UNION ALL SELECT 'price', snapshot_date, final IS NOT NULL FROM app_details LEFT JOIN prices USING (price_overview)
    UNION ALL SELECT 'metacritic', snapshot_date, score IS NOT NULL FROM app_details LEFT JOIN scores USING (metacritic)
    UNION ALL SELECT 'categories', snapshot_date, id IS NOT NULL FROM app_details JOIN category_items USING (categories)
    UNION ALL SELECT 'genres', snapshot_date, id IS NOT NULL FROM app_details JOIN genre_items USING (genres)
),
due AS (
    SELECT DISTINCT snapshot_date AS run_date, unnest(['raw', 'price', 'metacritic', 'categories', 'genres']) AS kind
    FROM app_details
)
SELECT 'details_' || due.kind || strftime(run_date, '_%Y_%m_%d') AS table_name, run_date,
       count(has_value) AS row_count, count(*) FILTER (has_value) AS value_count
FROM due LEFT JOIN loaded ON loaded.kind = due.kind AND snapshot_date <= run_date
GROUP BY ALL
