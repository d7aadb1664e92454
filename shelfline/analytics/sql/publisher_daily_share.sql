SELECT snapshot_date, lower(trim(publisher, ' ')) AS publisher_key, count(*) AS app_count, sum(ccu)::BIGINT AS ccu_sum,
       sum(ccu) / nullif(sum(sum(ccu)) OVER (PARTITION BY snapshot_date), 0) AS ccu_share,
       rank() OVER (PARTITION BY snapshot_date ORDER BY sum(ccu) DESC) AS day_rank,
       first(appid ORDER BY ccu DESC, appid) AS top_appid
FROM daily_stats WHERE ccu >= 0 AND publisher_key <> ''
GROUP BY snapshot_date, publisher_key
