-- The ten most played games of each genre and month.
-- uses: player_metrics_load, genre_links, latest_details
SELECT genre_id, month, (row_number() OVER (chart ORDER BY avg_players DESC, appid))::INT AS place,
    appid, name, avg_players, avg_players / nullif(sum(avg_players) OVER chart, 0) AS player_share
FROM player_metrics_load JOIN genre_links USING (appid) JOIN latest_details USING (appid)
WHERE isfinite(avg_players)
WINDOW chart AS (PARTITION BY genre_id, month)
QUALIFY place <= 10
