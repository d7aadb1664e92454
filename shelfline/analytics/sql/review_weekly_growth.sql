SELECT appid, date_trunc('week', snapshot_date)::DATE AS week_start, count(*) AS observed_days,
       coalesce(sum(up), 0)::BIGINT AS positive_gain, coalesce(sum(down), 0)::BIGINT AS negative_gain,
       count(*) FILTER (up + down < 0) AS falling_days, arg_max(positive + negative, snapshot_date) AS closing_total
FROM (
    SELECT *, positive - lag(positive) OVER timeline AS up, negative - lag(negative) OVER timeline AS down
    FROM daily_stats WHERE positive >= 0 AND negative >= 0
    WINDOW timeline AS (PARTITION BY appid ORDER BY snapshot_date)
)
GROUP BY ALL
