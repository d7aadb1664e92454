SELECT collector_id, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS request_count,
       count(*) FILTER (is_throttled) AS throttled,
       count(*) FILTER (NOT is_throttled AND (http_status IS NULL OR http_status >= 400)) AS failed,
       sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
FROM responses GROUP BY ALL
