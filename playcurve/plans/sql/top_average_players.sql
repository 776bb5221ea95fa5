-- Mean monthly players per game name.
-- uses: latest_details, player_metrics_load
SELECT name, mean(avg_players) AS avg
FROM player_metrics_load JOIN latest_details USING (appid)
GROUP BY ALL ORDER BY avg DESC NULLS FIRST
