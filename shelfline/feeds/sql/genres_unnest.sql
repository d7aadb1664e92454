SELECT snapshot_date, store_appid, id AS genres_id, description AS genres_description
FROM app_details JOIN genre_items USING (genres)
