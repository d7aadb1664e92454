WITH stats_history AS (
    SELECT *, CASE WHEN low < high THEN low END AS owners_low, CASE WHEN low < high THEN high END AS owners_high
    FROM (
        SELECT *,
               TRY_CAST(replace(regexp_extract(owners, '^([\d,]+) \.\. [\d,]+$', 1), ',', '') AS BIGINT) AS low,
               TRY_CAST(replace(regexp_extract(owners, '^[\d,]+ \.\. ([\d,]+)$', 1), ',', '') AS BIGINT) AS high
        FROM (
            SELECT * FROM app_stats ANTI JOIN crawl_rows USING (collector_id, snapshot_date)
            UNION ALL BY NAME
            SELECT page_rows.* FROM page_rows JOIN crawl_ends USING (collector_id, snapshot_date) WHERE page <= end_page
        )
        WHERE appid IS NOT NULL
    )
),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY appid) AS stats_rows, snapshot_date = max(snapshot_date) OVER () AS is_latest
    FROM stats_history
    QUALIFY row_number() OVER (
        PARTITION BY appid ORDER BY snapshot_date DESC, fetch_id DESC NULLS LAST, member_no DESC, record_id DESC) = 1
),
places AS (
    SELECT appid, chart,
           row_number() OVER (PARTITION BY chart ORDER BY chart_value DESC, ccu DESC NULLS LAST, appid)::INT AS pos
    FROM (SELECT *, unnest(['two_weeks', 'forever', 'owned']) AS chart,
                 unnest([average_2weeks, average_forever, owners_low]) AS chart_value FROM newest WHERE is_latest)
    WHERE chart_value > 0 QUALIFY pos <= 100
),
details_history AS (
    SELECT *, TRY_CAST(regexp_extract(store_appid, '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS appid
    FROM (
        SELECT snapshot_date, record_id, NULL AS fetch_id, store_appid, type, price_overview, metacritic, categories, genres
        FROM app_details
        UNION ALL
        SELECT snapshot_date, NULL, fetch_id, texts['store_appid'], texts['type'], texts['price_overview'],
               texts['metacritic'], texts['categories'], texts['genres']
        FROM new_records JOIN last_answers USING (collector_id, snapshot_date, appid)
    )
),
record AS (
    SELECT * FROM details_history WHERE type NOT IN ('', 'nan', 'None')
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY snapshot_date DESC, fetch_id DESC NULLS LAST, record_id DESC) = 1
)
SELECT appid, name, publisher, s.snapshot_date AS stats_date, ccu, owners_low, owners_high,
       TRY_CAST(regexp_extract(price, '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS usd_cents,
       CASE WHEN positive >= 0 AND negative >= 0 THEN positive / nullif(positive + negative, 0) END AS positive_share,
       type, currency, final AS local_price, score AS critic_score,
       (SELECT nullif(array_to_string(list_sort(list_distinct(list(id))), ','), '') FROM genre_items g
        WHERE g.genres = d.genres) AS genre_ids,
       (SELECT nullif(array_to_string(list_sort(list_distinct(list(id))), ','), '') FROM category_items c
        WHERE c.categories = d.categories) AS category_ids,
       d.snapshot_date AS details_date, stats_rows,
       (SELECT count(*) FROM details_history h WHERE h.appid = s.appid) AS details_rows,
       (SELECT pos FROM places p WHERE p.appid = s.appid AND chart = 'two_weeks') AS two_weeks_pos,
       (SELECT pos FROM places p WHERE p.appid = s.appid AND chart = 'forever') AS forever_pos,
       (SELECT pos FROM places p WHERE p.appid = s.appid AND chart = 'owned') AS owned_pos
FROM newest s
LEFT JOIN record d USING (appid)
LEFT JOIN prices USING (price_overview)
LEFT JOIN scores USING (metacritic)
