SELECT appid, date_trunc('month', snapshot_date)::DATE AS month_start,
       if(snapshot_date > latest - 28, 'daily', 'archive') AS tier,
       count(*) AS observed_days, max(snapshot_date) AS last_date,
       avg(ccu) FILTER (ccu >= 0) AS ccu_mean, max(ccu) FILTER (ccu >= 0) AS ccu_max, min(price_number) AS low_price,
       last(positive ORDER BY snapshot_date) AS positive, last(negative ORDER BY snapshot_date) AS negative,
       last(owners ORDER BY snapshot_date) AS owners
FROM daily_stats, (SELECT max(snapshot_date) AS latest FROM app_stats)
GROUP BY 1, 2, 3
