SELECT appid, today.snapshot_date, today.ccu, count(*) AS baseline_days, median(past.ccu::DOUBLE) AS baseline_median,
       today.ccu / nullif(baseline_median, 0) AS spike_ratio
FROM daily_stats today JOIN daily_stats past USING (appid)
WHERE today.ccu >= 50 AND past.ccu >= 0 AND today.snapshot_date - past.snapshot_date BETWEEN 1 AND 14
GROUP BY appid, today.snapshot_date, today.ccu
HAVING baseline_days >= 7 AND today.ccu > 3 * baseline_median
