WITH days AS (
    SELECT appid, snapshot_date, [price_number, initialprice_number, discount_number] AS terms,
           terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY appid ORDER BY snapshot_date) AS starts
    FROM daily_stats WHERE list_count(terms) = 3
),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY appid ORDER BY snapshot_date))::INT AS version_no FROM days
)
SELECT appid, version_no, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY appid ORDER BY version_no) AS valid_to,
       terms[1] AS price, terms[2] AS initialprice, terms[3] AS discount, count(*) AS observed_days
FROM numbered GROUP BY appid, version_no, terms
