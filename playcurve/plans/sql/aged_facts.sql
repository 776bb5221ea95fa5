-- Facts of released games with their age and everything that segments them.
-- uses: player_metrics_load, latest_details
SELECT appid, price_bucket, model, release_date,
    if(apart > 0 AND day(release_date) > 1, apart - 1, apart)::INT AS months_since_release,
    avg_players
FROM (
    SELECT *, datediff('month', release_date, month) AS apart
    FROM player_metrics_load JOIN latest_details USING (appid)
)
WHERE apart IS NOT NULL
