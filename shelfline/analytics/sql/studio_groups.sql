WITH RECURSIVE credits AS (SELECT DISTINCT appid, lower(studio) AS studio FROM app_studios),
reached (origin, studio) AS (
    SELECT studio, studio FROM credits
    UNION
    SELECT origin, partner.studio
    FROM reached JOIN credits USING (studio) JOIN credits partner USING (appid) WHERE partner.studio > origin
),
members AS (SELECT studio, min(origin) AS group_name FROM reached GROUP BY studio)
SELECT DISTINCT studio, group_name, count(DISTINCT studio) OVER (PARTITION BY group_name) AS group_studios,
       count(DISTINCT appid) OVER (PARTITION BY group_name) AS group_apps
FROM members JOIN credits USING (studio)
