-- Facts whose gain differs from the change since the month before.
-- uses: player_metrics_load
SELECT later.appid, later.month, later.gain,
    later.avg_players - earlier.avg_players AS expected_gain
FROM player_metrics_load later
JOIN player_metrics_load earlier
    ON later.appid = earlier.appid AND later.month = earlier.month + INTERVAL 1 MONTH
WHERE isfinite(later.gain) AND isfinite(later.avg_players) AND isfinite(earlier.avg_players)
    AND abs(later.gain - expected_gain) > 0.015
