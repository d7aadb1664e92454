SELECT appid, record_id, snapshot_date, max(snapshot_date) OVER (PARTITION BY appid) AS last_checked,
       is_stub, type, name, genres, price_overview
FROM details WHERE appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY is_stub, snapshot_date DESC, record_id DESC) = 1
