-- Game profiles with their tier and players per dollar.
-- uses: game_profile, price_bucket
SELECT game_profile.*, tiers.price_bucket,
    CASE WHEN price <> 0 THEN lifetime_avg_players / price END AS engagement_per_dollar,
    CASE WHEN price <> 0 THEN lifetime_peak_players / price::DOUBLE END AS peak_per_dollar
FROM game_profile JOIN price_bucket tiers USING (appid)
