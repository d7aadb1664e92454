WITH steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM app_stats) QUALIFY earlier IS NOT NULL
)
SELECT appid, later AS snapshot_date,
       CASE WHEN was.appid IS NULL THEN 'added' WHEN now.appid IS NULL THEN 'removed'
            WHEN was.name IS DISTINCT FROM now.name THEN 'renamed' END AS change_kind,
       was.name AS old_name, now.name AS new_name
FROM (SELECT appid, name, later FROM daily_stats JOIN steps ON snapshot_date = earlier) was
FULL JOIN (SELECT appid, name, later FROM daily_stats JOIN steps ON snapshot_date = later) now USING (appid, later)
WHERE change_kind IS NOT NULL
