-- Players and games per calendar month.
-- uses: player_metrics_load
SELECT month, sum(avg_players) AS total_players, count(*) AS active_games
FROM player_metrics_load GROUP BY ALL ORDER BY ALL
