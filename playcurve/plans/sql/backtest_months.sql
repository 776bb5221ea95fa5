-- The measured facts of the latest twelve months that follow another measured fact.
-- uses: player_metrics_load
WITH measured AS (FROM player_metrics_load WHERE isfinite(avg_players) AND avg_players >= 0)
SELECT later.appid, later.month, earlier.avg_players AS previous_players,
    later.avg_players AS actual_players
FROM measured later
JOIN measured earlier
    ON later.appid = earlier.appid AND later.month = earlier.month + INTERVAL 1 MONTH
WHERE later.month > (SELECT max(month) FROM measured) - INTERVAL 12 MONTH
