-- Lifetime statistics per game.
-- uses: player_metrics_load
SELECT appid, len(months) AS months_tracked, list_avg(players) AS lifetime_avg_players,
    list_max(peaks) AS lifetime_peak_players,
    if(isfinite(lifetime_avg_players) OR list_count(players) < 2,
        list_stddev_samp([value FOR value IN players IF isfinite(value)]), 'nan'
    ) AS player_volatility,
    months[1] AS first_month, months[-1] AS last_month
FROM (
    SELECT appid, list(month ORDER BY month) AS months, list(avg_players) AS players,
        list(peak_players) AS peaks
    FROM player_metrics_load GROUP BY appid
)
