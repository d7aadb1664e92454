SELECT snapshot_date, currency, count(*) AS pair_count, count(*) FILTER (final = price_number) AS equal_count,
       sum(final) / sum(price_number) AS price_level, max(snapshot_date - quoted_on)::INT AS max_age_days
FROM (
    SELECT s.snapshot_date, price_number, currency, final, q.written_at::DATE AS quoted_on
    FROM daily_stats s JOIN details q USING (appid) JOIN prices USING (price_overview)
    WHERE price_number > 0 AND currency IS NOT NULL AND final > 0 AND quoted_on <= s.snapshot_date
    QUALIFY row_number() OVER (PARTITION BY appid, s.snapshot_date ORDER BY q.written_at DESC, q.record_id DESC) = 1
)
GROUP BY ALL
