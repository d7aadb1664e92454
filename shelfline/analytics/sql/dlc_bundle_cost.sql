WITH apps AS (
    SELECT appid, type, currency, final::BIGINT AS price FROM newest_details LEFT JOIN prices USING (price_overview)
)
SELECT game.appid, game.currency, game.price AS base_price,
       count(*) AS listed_addons, count(extra.appid) AS known_addons,
       count(extra.price) FILTER (extra.currency = game.currency) AS priced_addons,
       coalesce(sum(extra.price) FILTER (extra.currency = game.currency), 0)::BIGINT AS addons_price,
       game.price + addons_price AS bundle_price
FROM apps game JOIN app_addons USING (appid) LEFT JOIN apps extra ON extra.appid = addon
WHERE game.type = 'game'
GROUP BY game.appid, game.currency, game.price
