SELECT appid, today.snapshot_date, today.price_number AS price_cents, min(past.price_number) AS previous_low,
       first(past.snapshot_date ORDER BY past.price_number, past.snapshot_date) AS previous_low_date
FROM daily_stats today JOIN daily_stats past USING (appid)
WHERE today.price_number > 0 AND past.price_number > 0 AND past.snapshot_date < today.snapshot_date
GROUP BY appid, today.snapshot_date, today.price_number
HAVING price_cents < previous_low
