SELECT DISTINCT record_id, snapshot_date, store_appid, final, score,
       (SELECT count(*) FROM category_items c WHERE c.categories = d.categories) AS category_rows,
       (SELECT count(*) FROM genre_items g WHERE g.genres = d.genres) AS genre_rows
FROM app_details d LEFT JOIN prices USING (price_overview) LEFT JOIN scores USING (metacritic)
