SELECT appid, newest.snapshot_date AS last_record_date, min(stub.snapshot_date) AS failing_since,
       count(DISTINCT stub.snapshot_date) AS failed_weeks
FROM details stub LEFT JOIN newest_details newest USING (appid)
WHERE appid IS NOT NULL AND (newest.snapshot_date IS NULL OR stub.snapshot_date > newest.snapshot_date)
GROUP BY appid, newest.snapshot_date
