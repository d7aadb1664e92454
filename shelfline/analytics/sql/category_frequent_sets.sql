WITH RECURSIVE total AS (SELECT count(DISTINCT appid) AS apps FROM app_categories),
contained (appid, ids) AS (
    SELECT DISTINCT appid, []::INT[] FROM app_categories
    UNION ALL
    SELECT appid, list_append(ids, category_id)
    FROM contained JOIN app_categories USING (appid) WHERE len(ids) = 0 OR category_id > ids[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY ids, category_id) >= (SELECT apps FROM total)
)
SELECT array_to_string(ids, ',') AS category_ids, len(ids)::INT AS set_size, count(*) AS app_count,
       count(*) / (SELECT apps FROM total) AS support
FROM contained WHERE len(ids) > 0 GROUP BY ids
