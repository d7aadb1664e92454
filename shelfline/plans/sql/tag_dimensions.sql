WITH records AS (SELECT DISTINCT record_id, snapshot_date, appid, categories, genres FROM details),
mentions AS (
    SELECT *, count(description) OVER (PARTITION BY tag_kind, id, description) AS votes
    FROM (
        SELECT 'category' AS tag_kind, * FROM records JOIN category_items USING (categories)
        UNION ALL BY NAME
        SELECT 'genre' AS tag_kind, * FROM records JOIN genre_items USING (genres)
    )
)
SELECT tag_kind, id AS tag_id, first(description ORDER BY votes DESC, description) AS description,
       count(DISTINCT description) AS variant_count, count(DISTINCT appid) AS app_count,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM mentions WHERE id IS NOT NULL GROUP BY ALL
