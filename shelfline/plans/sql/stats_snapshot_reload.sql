SELECT collector_id, snapshot_date, origin, count(*) AS row_count, count(DISTINCT appid) AS app_count,
       sum(ccu)::BIGINT AS ccu_sum
FROM (
    SELECT *, 'stored' AS origin FROM app_stats ANTI JOIN crawl_rows USING (collector_id, snapshot_date)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS origin FROM crawl_rows SEMI JOIN app_stats USING (collector_id, snapshot_date)
    UNION ALL BY NAME
    SELECT *, 'added' AS origin FROM crawl_rows ANTI JOIN app_stats USING (collector_id, snapshot_date)
)
GROUP BY ALL
