SELECT snapshot_date, name, store_appid, score, url
FROM app_details LEFT JOIN scores USING (metacritic)
