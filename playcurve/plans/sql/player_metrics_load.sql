-- The last arrival per known app and month.
-- uses: valid_player_rows
SELECT appid, month, avg_players, gain, percent_gain, peak_players
FROM valid_player_rows
WHERE appid IN (SELECT appid FROM app_details)
QUALIFY load_seq = max(load_seq) OVER (PARTITION BY appid, month)
