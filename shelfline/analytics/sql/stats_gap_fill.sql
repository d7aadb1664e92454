SELECT appid, series_date, (series_date - max(snapshot_date))::INT AS days_stale,
       arg_max(positive, snapshot_date) AS positive, arg_max(negative, snapshot_date) AS negative,
       arg_max(ccu, snapshot_date) AS ccu, arg_max(owners, snapshot_date) AS owners
FROM (
    SELECT appid, unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS series_date
    FROM daily_stats GROUP BY appid
)
JOIN daily_stats USING (appid)
WHERE snapshot_date <= series_date
GROUP BY appid, series_date
