WITH raw AS (
    SELECT store_appid, price_overview, metacritic, categories, genres FROM app_details
    UNION ALL
    SELECT coalesce(texts['store_appid'], 'nan'), texts['price_overview'], texts['metacritic'],
           texts['categories'], texts['genres']
    FROM new_records
),
loaded AS (
    SELECT 'raw' AS kind, store_appid, NULL::INT AS value FROM raw
    UNION ALL SELECT 'price', store_appid, final FROM raw LEFT JOIN prices USING (price_overview)
    UNION ALL SELECT 'metacritic', store_appid, score FROM raw LEFT JOIN scores USING (metacritic)
    UNION ALL SELECT 'categories', store_appid, id FROM raw JOIN category_items USING (categories)
    UNION ALL SELECT 'genres', store_appid, id FROM raw JOIN genre_items USING (genres)
)
SELECT 'details_' || kind || (SELECT strftime(date_trunc('week', max(fetched_at)), '_%Y_%m_%d') FROM detail_payloads)
           AS table_name,
       store_appid, count(*) AS row_count, sum(value)::BIGINT AS value_sum
FROM loaded GROUP BY kind, store_appid
