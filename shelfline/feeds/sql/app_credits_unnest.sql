SELECT appid, credit_role, coalesce(min(pos), 0) AS credit_pos, studio
FROM (SELECT appid, unnest(['developer', 'publisher']) AS credit_role FROM newest_details)
LEFT JOIN app_studios USING (appid, credit_role)
GROUP BY appid, credit_role, studio
