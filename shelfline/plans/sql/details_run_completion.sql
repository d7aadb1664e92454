WITH entries AS (
    SELECT collector_id, list_date AS snapshot_date, appid,
           ((row_number() OVER (PARTITION BY collector_id, list_date ORDER BY appid) + 99) // 100)::INT AS batch_num
    FROM app_lists WHERE appid IS NOT NULL
),
finished AS (
    SELECT collector_id, snapshot_date FROM resume_log GROUP BY ALL
    HAVING regexp_full_match(arg_min(line_text, line_no), '[^,]*,[^,]*\(0\)\.parquet,\d{1,9}\s*')
),
open_entries AS (
    SELECT * FROM entries
    ANTI JOIN finished USING (collector_id, snapshot_date)
    ANTI JOIN app_details USING (collector_id, snapshot_date, batch_num)
    LEFT JOIN new_records USING (collector_id, snapshot_date, appid)
),
parts AS (
    SELECT collector_id, snapshot_date, batch_num, 'stored' AS part, price_overview, metacritic, categories, genres
    FROM app_details
    UNION ALL
    SELECT collector_id, snapshot_date, batch_num, if(texts IS NULL, 'waiting', 'added'),
           texts['price_overview'], texts['metacritic'], texts['categories'], texts['genres']
    FROM open_entries
    UNION ALL
    SELECT collector_id, snapshot_date, batch_num, 'listed', NULL, NULL, NULL, NULL FROM entries
)
SELECT *, min(batch_num) FILTER (waiting_entries > 0) OVER (PARTITION BY collector_id, snapshot_date) AS resume_batch
FROM (
    SELECT collector_id, snapshot_date, batch_num, count(*) FILTER (part = 'added') AS added_rows,
           count(*) FILTER (part = 'waiting') AS waiting_entries,
           count(*) FILTER (part IN ('stored', 'added')) AS raw_rows,
           coalesce(sum(c.items), 0)::BIGINT AS category_rows, coalesce(sum(g.items), 0)::BIGINT AS genre_rows,
           sum(final)::BIGINT AS final_sum, sum(score)::BIGINT AS score_sum
    FROM parts
    LEFT JOIN prices USING (price_overview)
    LEFT JOIN scores USING (metacritic)
    LEFT JOIN (SELECT categories, count(*) AS items FROM category_items GROUP BY ALL) c USING (categories)
    LEFT JOIN (SELECT genres, count(*) AS items FROM genre_items GROUP BY ALL) g USING (genres)
    GROUP BY ALL
)
