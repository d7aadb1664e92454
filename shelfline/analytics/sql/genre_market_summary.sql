SELECT genre_id, count(*) AS app_count, sum(owners_low)::BIGINT AS owners_low_sum,
       median(price_number::DOUBLE) FILTER (price_number > 0) AS median_paid_cents,
       regr_count(score, positive_share)::BIGINT AS rated_apps,
       CASE WHEN rated_apps >= 3 AND isfinite(corr(score, positive_share)) THEN corr(score, positive_share) END
           AS critic_player_corr
FROM newest_stats JOIN newest_details USING (appid) JOIN app_genres USING (appid) LEFT JOIN scores USING (metacritic)
GROUP BY genre_id
