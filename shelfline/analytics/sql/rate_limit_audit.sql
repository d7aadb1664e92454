SELECT collector_id, fetched_at::DATE AS fetch_date, count(*) AS request_count, max(recent) AS peak_load,
       count(*) FILTER (recent > 200) AS over_limit, count(*) FILTER (is_throttled) AS throttled
FROM (
    SELECT *, (SELECT count(*) FROM responses other
               WHERE other.collector_id = own.collector_id AND other.fetched_at <= own.fetched_at
                 AND other.fetched_at > own.fetched_at - INTERVAL 300 SECOND) AS recent
    FROM responses own
)
GROUP BY ALL
