SELECT appid,
       CASE WHEN s.appid IS NULL THEN 'details_only' WHEN d.appid IS NOT NULL THEN 'both'
            WHEN asked.appid IS NOT NULL THEN 'stub_only' ELSE 'stats_only' END AS coverage,
       s.name AS stats_name, d.name AS details_name, d.snapshot_date AS details_date, s.name = d.name AS names_equal
FROM (SELECT * FROM daily_stats WHERE snapshot_date = (SELECT max(snapshot_date) FROM app_stats)) s
FULL JOIN (SELECT DISTINCT appid FROM details WHERE appid IS NOT NULL) asked USING (appid)
LEFT JOIN newest_details d USING (appid)
