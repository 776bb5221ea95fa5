-- Each app and month as its last run left it, with the number of runs that changed it.
-- uses: valid_player_rows
WITH deliveries AS (
    SELECT * FROM valid_player_rows
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY appid, month, run_month)
), compared AS (
    SELECT *, [avg_players, gain, percent_gain, peak_players] AS measures,
        lag(measures) OVER (PARTITION BY appid, month ORDER BY run_month) AS earlier
    FROM deliveries
)
SELECT appid, month, avg_players, gain, percent_gain, peak_players,
    min(run_month) OVER fact AS first_run, run_month AS last_run,
    count(earlier) FILTER (earlier IS DISTINCT FROM measures) OVER fact AS revisions
FROM compared
WINDOW fact AS (PARTITION BY appid, month)
QUALIFY run_month = max(run_month) OVER fact
