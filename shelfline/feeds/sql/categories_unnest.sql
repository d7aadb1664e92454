SELECT snapshot_date, store_appid, id AS categories_id, description AS categories_description
FROM app_details JOIN category_items USING (categories)
