-- The facts of the app with the longest history, and those of the latest month.
-- uses: player_metrics_load
SELECT 'app' AS lookup, * FROM player_metrics_load
WHERE appid = (
    SELECT appid FROM player_metrics_load GROUP BY appid ORDER BY count(*) DESC, appid LIMIT 1
)
UNION ALL
SELECT 'month', * FROM player_metrics_load
WHERE month = (SELECT max(month) FROM player_metrics_load)
