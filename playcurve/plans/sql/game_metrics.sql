-- Facts with their app's name, price and review score.
-- uses: app_combined_details, player_metrics_load
SELECT appid, name, is_free, price_usd, review_score, month, avg_players, peak_players, percent_gain
FROM player_metrics_load NATURAL JOIN app_combined_details
