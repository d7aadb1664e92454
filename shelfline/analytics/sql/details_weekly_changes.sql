SELECT appid, snapshot_date, field_name, lag(snapshot_date) OVER field_history AS previous_date,
       lag(value) OVER field_history AS old_value, value AS new_value
FROM (
    SELECT appid, snapshot_date, field_name,
           CASE WHEN text IN ('', 'nan', 'None') THEN NULL
                WHEN field_name = 'required_age' THEN regexp_replace(text, '\.0$', '') ELSE text END AS value
    FROM (
        SELECT * EXCLUDE (record_id, collector_id, batch_num, written_at, store_appid, is_stub)
        FROM details WHERE appid IS NOT NULL AND NOT is_stub
        QUALIFY row_number() OVER (PARTITION BY appid, snapshot_date ORDER BY record_id DESC) = 1
    ) UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (appid, snapshot_date))))
)
WINDOW field_history AS (PARTITION BY appid, field_name ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
