WITH paused AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY collector_id ORDER BY fetched_at) + INTERVAL 30 MINUTE
                  AS starts
    FROM responses
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY collector_id ORDER BY fetched_at) AS sitting FROM paused
)
SELECT collector_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS request_count,
       count(*) FILTER (is_throttled) AS throttled, last(appid ORDER BY fetched_at, fetch_id) AS last_appid
FROM numbered GROUP BY collector_id, sitting
