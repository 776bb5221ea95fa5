-- Distinct active apps by genre and year with all subtotals, where null stands for all.
-- uses: player_metrics_load, genre_links
SELECT genre_id, activity_year, count(DISTINCT appid) AS active_games
FROM (SELECT appid, unnest([year(month)::INT, NULL]) AS activity_year FROM player_metrics_load)
JOIN (
    SELECT appid, genre_id FROM genre_links UNION SELECT appid, NULL FROM player_metrics_load
) USING (appid)
GROUP BY ALL
