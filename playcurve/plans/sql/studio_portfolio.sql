-- Games, reviews and players per developer and publisher.
-- uses: studio_credits, app_combined_details, game_lifecycle
SELECT studio_role, studio, count(*) AS apps, count(months_tracked) AS tracked_apps,
    sum(total_reviews)::BIGINT AS total_reviews, mean(lifetime_avg_players) AS mean_players,
    max(lifetime_peak_players) AS best_peak_players
FROM studio_credits JOIN app_combined_details USING (appid) LEFT JOIN game_lifecycle USING (appid)
GROUP BY ALL
