WITH weeks AS (
    SELECT appid, date_trunc('week', snapshot_date)::DATE AS monday, arg_max(owners_low, snapshot_date) AS low
    FROM daily_stats WHERE owners_low IS NOT NULL GROUP BY ALL
)
SELECT later.monday AS week_start, earlier.low AS from_low, later.low AS to_low, count(*) AS app_count,
       count(*) / sum(count(*)) OVER (PARTITION BY later.monday, earlier.low) AS share
FROM weeks earlier JOIN weeks later ON later.appid = earlier.appid AND later.monday = earlier.monday + 7
GROUP BY later.monday, earlier.low, later.low
