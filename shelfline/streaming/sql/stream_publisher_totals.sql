SELECT publisher, count(*) AS app_count, coalesce(sum(ccu), 0)::BIGINT AS ccu_sum,
       coalesce(sum(positive), 0)::BIGINT AS positive_sum, coalesce(sum(negative), 0)::BIGINT AS negative_sum,
       max(snapshot_date) AS newest_date
FROM newest_stats WHERE publisher <> '' GROUP BY publisher
