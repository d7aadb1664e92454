WITH priced AS (
    SELECT appid, snapshot_date, price_number AS price_cents, initialprice_number AS list_cents,
           discount_number AS stated_discount
    FROM daily_stats WHERE price_cents BETWEEN 1 AND list_cents AND stated_discount <= 100
),
starts AS (
    SELECT today.*, min(past.price_cents) AS prior_low
    FROM priced today JOIN priced past USING (appid)
    WHERE today.stated_discount > 0 AND today.snapshot_date - past.snapshot_date BETWEEN 1 AND 30
    GROUP BY ALL
    HAVING arg_max(past.stated_discount, past.snapshot_date) = 0
)
SELECT *, (prior_low - price_cents) / prior_low * 100 AS real_discount FROM starts WHERE prior_low < list_cents
