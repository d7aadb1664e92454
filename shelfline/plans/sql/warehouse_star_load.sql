WITH records AS (
    SELECT appid, snapshot_date, type,
           (SELECT nullif(array_to_string(list_sort(list_distinct(list(id))), ','), '') FROM genre_items g
            WHERE g.genres = d.genres) AS genre_ids
    FROM details d WHERE appid IS NOT NULL AND NOT is_stub
    QUALIFY row_number() OVER (PARTITION BY appid, snapshot_date ORDER BY record_id DESC) = 1
),
facts AS (
    SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY appid ORDER BY snapshot_date) AS starts
    FROM (SELECT *, to_json([name, publisher, type, genre_ids])::VARCHAR AS attributes
          FROM daily_stats ASOF LEFT JOIN records USING (appid, snapshot_date))
),
versions AS (
    SELECT *, max(if(starts, snapshot_date, NULL)) OVER (PARTITION BY appid ORDER BY snapshot_date) AS valid_from,
           min(if(starts, snapshot_date, NULL)) OVER (
               PARTITION BY appid ORDER BY snapshot_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
    FROM facts
)
SELECT appid, snapshot_date, dense_rank() OVER (ORDER BY valid_from, appid) AS app_key, valid_from, valid_to,
       name, publisher, type, genre_ids, ccu, price_number AS usd_cents
FROM versions
