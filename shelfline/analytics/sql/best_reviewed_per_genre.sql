SELECT genre_id,
       row_number() OVER (PARTITION BY genre_id ORDER BY positive_share DESC, positive + negative DESC, appid)::INT
           AS genre_pos,
       appid, s.name, positive + negative AS review_count, positive_share
FROM newest_stats s JOIN newest_details USING (appid) JOIN app_genres USING (appid)
WHERE type = 'game' AND positive_share IS NOT NULL AND review_count >= 50
QUALIFY genre_pos <= 10
