SELECT asked.fetch_id, asked.collector_id, asked.appid, answer.fetch_id AS answer_fetch_id,
       (epoch_us(answer.fetched_at) - epoch_us(asked.fetched_at)) / 1e6 AS wait_seconds
FROM responses asked
LEFT JOIN responses answer
    ON answer.collector_id = asked.collector_id AND answer.appid = asked.appid AND NOT answer.is_throttled
   AND answer.fetched_at > asked.fetched_at AND answer.fetched_at <= asked.fetched_at + INTERVAL 600 SECOND
WHERE asked.is_throttled
QUALIFY row_number() OVER (PARTITION BY asked.fetch_id ORDER BY answer.fetched_at, answer.fetch_id) = 1
