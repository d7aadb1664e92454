SELECT app_type, pricing, release_year, count(*) AS app_count, count(*) FILTER (on_mac) AS mac_apps,
       count(*) FILTER (on_linux) AS linux_apps, coalesce(sum(recommendation_count), 0)::BIGINT AS recommendation_sum
FROM (
    SELECT *, type AS app_type,
           CASE is_free WHEN 'True' THEN 'free' WHEN 'False' THEN 'paid' ELSE 'unknown' END AS pricing,
           coalesce(nullif(regexp_extract(release_text, '\d{4}'), ''), 'unknown') AS release_year
    FROM newest_details JOIN typed_facts USING (record_id)
)
GROUP BY CUBE (app_type, pricing, release_year) HAVING count(*) > 0
