-- Each genre's early low and later high as multiples of its first month.
-- uses: genre_lifecycle_curve
SELECT genre, max(avg_players) FILTER (months_since_release = 1) AS launch_players,
    min(avg_players) FILTER (months_since_release BETWEEN 2 AND 6) / launch_players
        AS early_low_ratio,
    max(avg_players) FILTER (months_since_release >= 7) / launch_players AS later_high_ratio
FROM genre_lifecycle_curve WHERE isfinite(avg_players)
GROUP BY genre HAVING launch_players > 0
