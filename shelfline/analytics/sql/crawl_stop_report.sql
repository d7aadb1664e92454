SELECT collector_id, snapshot_date, stop_page,
       count(doc) FILTER (page <= end_page) AS kept_pages,
       count(*) FILTER (page <= end_page AND doc IS NULL) AS empty_pages,
       end_page + 1 - kept_pages - empty_pages AS missing_pages,
       coalesce(sum(len(json_keys(doc))) FILTER (page <= end_page), 0)::BIGINT AS kept_entries,
       count(doc) FILTER (page > end_page) AS dropped_pages,
       coalesce(sum(len(json_keys(doc))) FILTER (page > end_page), 0)::BIGINT AS dropped_entries
FROM crawl_pages JOIN crawl_ends USING (collector_id, snapshot_date)
GROUP BY collector_id, snapshot_date, stop_page, end_page
