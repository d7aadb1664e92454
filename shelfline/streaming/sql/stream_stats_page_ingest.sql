SELECT collector_id, snapshot_date, page, fetch_id, appid, name, owners, price, ccu FROM page_rows
