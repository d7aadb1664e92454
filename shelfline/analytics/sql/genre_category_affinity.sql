WITH pairs AS (
    SELECT *, count(DISTINCT appid) OVER (PARTITION BY genre_id) AS genre_apps,
           count(DISTINCT appid) OVER (PARTITION BY category_id) AS category_apps,
           count(DISTINCT appid) OVER () AS all_apps
    FROM app_genres JOIN app_categories USING (appid)
)
SELECT genre_id, category_id, count(*) AS pair_apps, genre_apps, category_apps,
       count(*) / genre_apps AS confidence, count(*) * all_apps / (genre_apps * category_apps) AS lift
FROM pairs GROUP BY genre_id, category_id, genre_apps, category_apps, all_apps
