WITH kept AS (
    SELECT appid, snapshot_date, ccu, discount_number,
           row_number() OVER (PARTITION BY appid ORDER BY snapshot_date)
           - row_number() OVER (PARTITION BY appid, discount_number > 0 ORDER BY snapshot_date) AS island
    FROM daily_stats WHERE discount_number <= 100 AND ccu >= 0
),
campaigns AS (
    SELECT appid, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) AS observed_days,
           max(discount_number)::INT AS max_discount, avg(ccu) AS ccu_during
    FROM kept WHERE discount_number > 0 GROUP BY appid, island
)
SELECT *, ccu_during / nullif(ccu_before, 0) AS uplift
FROM (
    SELECT *, (SELECT avg(ccu) FROM kept
               WHERE kept.appid = campaigns.appid AND discount_number = 0
                 AND start_date - snapshot_date BETWEEN 1 AND 7) AS ccu_before
    FROM campaigns
)
