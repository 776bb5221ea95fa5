-- Price, review ratio and lifetime statistics per tracked game.
-- uses: latest_details, safe_ratio, game_lifecycle
SELECT appid, name, is_free, price_usd AS price, review_ratio, lifetime_avg_players,
    lifetime_peak_players, player_volatility, months_tracked
FROM game_lifecycle JOIN latest_details USING (appid) JOIN safe_ratio USING (appid)
