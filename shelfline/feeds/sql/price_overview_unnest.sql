SELECT snapshot_date, name, store_appid, is_free, prices.* EXCLUDE (price_overview)
FROM app_details LEFT JOIN prices USING (price_overview)
