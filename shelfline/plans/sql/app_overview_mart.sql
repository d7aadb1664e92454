SELECT appid, s.name, publisher, s.snapshot_date AS stats_date, ccu, owners_low, owners_high,
       price_number AS usd_cents, positive_share, type, currency, final AS local_price, score AS critic_score,
       (SELECT string_agg(genre_id, ',' ORDER BY genre_id) FROM app_genres g WHERE g.appid = s.appid) AS genre_ids,
       (SELECT string_agg(category_id, ',' ORDER BY category_id) FROM app_categories c WHERE c.appid = s.appid)
           AS category_ids
FROM newest_stats s
LEFT JOIN newest_details USING (appid)
LEFT JOIN prices USING (price_overview)
LEFT JOIN scores USING (metacritic)
