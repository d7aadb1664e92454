SELECT DISTINCT record_id, snapshot_date, appid,
       CASE WHEN NOT is_stub THEN type END AS type,
       CASE WHEN name NOT IN ('', 'nan', 'None') THEN name END AS name,
       TRY_CAST(regexp_extract(required_age, '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS required_age,
       CASE is_free WHEN 'True' THEN true WHEN 'False' THEN false END AS is_free,
       on_windows, on_mac, on_linux, recommendation_count, coming_soon,
       CASE WHEN regexp_full_match(release_text, '(\d\d? [A-Z][a-z]{2}|[A-Z][a-z]{2} \d\d?), \d{4}')
            THEN try_strptime(release_text, ['%d %b, %Y', '%b %d, %Y'])::DATE END AS released_on
FROM details JOIN typed_facts USING (record_id)
