SELECT collector_id, snapshot_date, page, if(asked.page IS NULL, 'never_asked', 'failed') AS reason
FROM (
    SELECT collector_id, snapshot_date,
           unnest(generate_series(0, coalesce(max(page) FILTER (doc IS NOT NULL), 0))) AS page
    FROM crawl_pages GROUP BY collector_id, snapshot_date
)
LEFT JOIN crawl_pages asked USING (collector_id, snapshot_date, page)
WHERE doc IS NULL
